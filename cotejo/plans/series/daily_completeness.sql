-- Funds expected and reporting on every day of each side's span.
WITH funds AS (
    SELECT side, codigo_neg, min(fecha_corte) AS opened, max(fecha_corte) AS closed FROM both_sides GROUP BY ALL
), days AS (
    SELECT side, unnest(generate_series(min(opened), max(closed), INTERVAL 1 DAY))::DATE AS fecha
    FROM funds
    GROUP BY side
), counted AS (
    SELECT *, (SELECT count(*) FROM funds f WHERE f.side = d.side AND fecha BETWEEN opened AND closed)
               AS expected_funds,
           (SELECT count(DISTINCT codigo_neg) FROM both_sides b WHERE b.side = d.side AND fecha_corte = fecha)
               AS reporting_funds
    FROM days d
)
SELECT *, expected_funds - reporting_funds AS missing_funds, expected_funds > 0 AND reporting_funds = 0 AS outage
FROM counted
