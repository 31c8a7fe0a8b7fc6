-- The report rows dated after their fund's end date.
SELECT tipo_entidad, codigo_entidad, codigo_neg, fecha_hasta_trans, count(*) AS row_count,
       count(DISTINCT fecha_corte) AS day_count, min(fecha_corte) AS fecha_minima, max(fecha_corte) AS fecha_maxima,
       count(DISTINCT fecha_corte) FILTER (published) AS published_days,
       bool_or(cerrado IS NOT DISTINCT FROM 0) AS flagged_open
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM open_data_normalize r
        WHERE r.fecha_corte = l.fecha_corte AND r.codigo_negocio = l.codigo_neg
          AND r.tipo_entidad = l.tipo_entidad AND r.codigo_entidad = l.codigo_entidad
    ) AS published
    FROM fund_report l
    WHERE fecha_corte > fecha_hasta_trans
)
GROUP BY ALL
