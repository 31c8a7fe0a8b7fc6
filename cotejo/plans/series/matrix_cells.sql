-- Every fund with every observed date, and whether it reported then.
SELECT *, EXISTS (
    SELECT 1 FROM fund_report r WHERE r.codigo_neg = cells.codigo_neg AND r.fecha_corte = cells.fecha
) AS present
FROM (SELECT *, unnest((SELECT list(DISTINCT fecha_corte) FROM fund_report)) AS fecha FROM series_coverage) cells
