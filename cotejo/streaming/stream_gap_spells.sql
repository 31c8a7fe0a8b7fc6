-- The stretches between a fund's successive published dates.
SELECT codigo_negocio, previous + 1 AS fecha_inicio, fecha_corte - 1 AS fecha_fin,
       (fecha_corte - previous - 1)::INT AS calendar_days
FROM (
    SELECT *, lag(fecha_corte) OVER (PARTITION BY codigo_negocio ORDER BY fecha_corte) AS previous
    FROM open_data_normalize
)
WHERE fecha_corte - previous > 1
