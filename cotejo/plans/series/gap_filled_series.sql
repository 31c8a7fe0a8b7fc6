-- Every day of a share class's span with its latest unit value.
WITH days AS (
    SELECT codigo_neg, tipo_participa,
           unnest(generate_series(min(fecha_corte), max(fecha_corte), INTERVAL 1 DAY))::DATE AS fecha
    FROM daily_unit_values
    GROUP BY codigo_neg, tipo_participa
)
SELECT days.*, vlr_unid, fecha_corte AS source_date, (fecha - fecha_corte)::INT AS days_stale
FROM days
ASOF JOIN daily_unit_values filed
    ON filed.codigo_neg = days.codigo_neg AND filed.tipo_participa = days.tipo_participa AND fecha >= fecha_corte
