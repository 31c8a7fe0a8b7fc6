-- The summary of the daily audit of 2024-01-11.
WITH run AS (
    SELECT fecha_inicio, fecha_fin, [sum(mismatched_keys), sum(missing_left), sum(missing_right)] AS figures
    FROM daily_windows LEFT JOIN daily_figures ON fecha_corte BETWEEN fecha_inicio AND fecha_fin
    WHERE run_date = DATE '2024-01-11'
    GROUP BY ALL
)
SELECT unnest(['Cantidad de dias con Diferencia', 'No Registrados en TeraData', 'No Registrados en Datos Abiertos'])
           AS observacion,
       unnest([coalesce(figure, 0) FOR figure IN figures])::BIGINT AS cantidad, fecha_inicio, fecha_fin
FROM run
