-- The summary of the full audit of 2024-01-12.
SELECT unnest(['Cantidad de dias con Diferencia', 'No Registrados en TeraData', 'No Registrados en Datos Abiertos'])
           AS observacion,
       unnest([mismatched_keys, missing_left, missing_right]) AS cantidad,
       fecha_inicio, fecha_fin, left_rows, right_rows, gap_rows
FROM full_history_figures
