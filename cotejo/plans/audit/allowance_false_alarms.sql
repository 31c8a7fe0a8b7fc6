-- The count differences of a separate audit for each allowance, set against the final ones.
WITH arrivals AS (
    SELECT fecha_corte, cargado_en::DATE AS day FROM line_facts WHERE nivel2 IN (2, 3) AND fecha_corte IS NOT NULL
    UNION
    SELECT fecha_corte, publicado_en::DATE FROM open_data_normalize
), allowances AS (
    SELECT unnest(generate_series(1, greatest(max(seen.open_before - cut_off.open_before), 1)))::INT AS allowance
    FROM arrivals
    JOIN calendar_days cut_off ON cut_off.day = fecha_corte
    JOIN calendar_days seen ON seen.day = arrivals.day + 1
), runs AS (
    SELECT cut_off.day AS fecha_corte, allowance, run.day AS run_date
    FROM calendar_days cut_off CROSS JOIN allowances
    JOIN business_days run ON run.number = cut_off.open_before + allowance
    WHERE cut_off.day IN (SELECT fecha_corte FROM arrivals)
), lines AS (
    SELECT * EXCLUDE (nivel2, valor, cargado_en),
           sum(valor) FILTER (nivel2 = 2) AS subtype, sum(valor) FILTER (nivel2 = 3) AS fund
    FROM line_facts JOIN runs USING (fecha_corte)
    WHERE cargado_en < run_date AND nivel2 IN (2, 3)
    GROUP BY ALL
), arrived AS (
    SELECT allowance, fecha_corte, codigo_patrimonio AS codigo_neg, 1 AS sign
    FROM lines JOIN patrimonios_autonomos USING (tipo_entidad, codigo_entidad)
    WHERE subtype = subtipo_patrimonio AND fund = codigo_patrimonio AND fund <> 1
    UNION ALL
    SELECT allowance, fecha_corte, codigo_negocio, -1
    FROM open_data_normalize JOIN runs USING (fecha_corte)
    WHERE publicado_en < run_date
), early AS (
    SELECT allowance, fecha_corte, codigo_neg, true AS raised FROM arrived GROUP BY ALL HAVING sum(sign) <> 0
), final AS (
    SELECT allowance, fecha_corte, codigo_neg, true AS lasting
    FROM reconcile_counts CROSS JOIN allowances
    WHERE mismatch = 1
), compared AS (
    SELECT year(fecha_corte)::INT AS anho, allowance, raised, lasting
    FROM early FULL JOIN final USING (allowance, fecha_corte, codigo_neg)
)
SELECT anho, allowance, count(raised) AS findings, count(raised) FILTER (lasting IS NULL) AS false_alarms,
       count(lasting) FILTER (raised IS NULL) AS overlooked
FROM (SELECT DISTINCT year(fecha_corte)::INT AS anho, allowance FROM arrivals CROSS JOIN allowances)
LEFT JOIN compared USING (anho, allowance)
GROUP BY ALL
