-- Both sides' counts from only the data that had arrived before each of some run dates.
WITH runs AS (
    SELECT unnest(['2024-01-09', '2024-01-10', '2024-01-12', '2024-01-19', '2024-01-26'])::DATE AS run_date
), lines AS (
    SELECT * EXCLUDE (nivel2, valor, cargado_en),
           sum(valor) FILTER (nivel2 = 2) AS subtype, sum(valor) FILTER (nivel2 = 3) AS fund
    FROM runs JOIN line_facts ON cargado_en < run_date
    GROUP BY ALL
), arrived AS (
    SELECT run_date, fecha_corte, codigo_patrimonio AS codigo_neg, true AS is_left
    FROM lines JOIN patrimonios_autonomos USING (tipo_entidad, codigo_entidad)
    WHERE subtype = subtipo_patrimonio AND fund = codigo_patrimonio AND fund <> 1
    UNION ALL
    SELECT run_date, fecha_corte, codigo_negocio, false FROM runs JOIN open_data_normalize ON publicado_en < run_date
)
SELECT run_date, fecha_corte, codigo_neg, count(*) FILTER (is_left) AS left_count,
       count(*) FILTER (NOT is_left) AS right_count, left_count - right_count AS diferencia
FROM arrived
GROUP BY run_date, fecha_corte, codigo_neg
