-- The days of a share class's span on which its fund filed without it.
WITH classes AS (
    SELECT codigo_neg, tipo_participa, min(fecha_corte) AS fecha_minima, max(fecha_corte) AS fecha_maxima
    FROM fund_report
    WHERE tipo_participa IS NOT NULL
    GROUP BY ALL
), filings AS (
    SELECT codigo_neg, fecha_corte AS fecha, list_distinct(list(tipo_participa)) AS present
    FROM fund_report
    GROUP BY ALL
)
SELECT codigo_neg, tipo_participa, fecha, fecha_minima, fecha_maxima, len(present) AS classes_present
FROM classes JOIN filings USING (codigo_neg)
WHERE fecha BETWEEN fecha_minima AND fecha_maxima AND NOT list_contains(present, tipo_participa)
