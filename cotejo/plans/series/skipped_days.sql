-- The days of each fund's span on which it has no row.
SELECT *, fecha IN (SELECT fecha_corte FROM fund_report) AS observed
FROM (
    SELECT codigo_neg, unnest(generate_series(fecha_minima, fecha_maxima, INTERVAL 1 DAY))::DATE AS fecha
    FROM series_coverage
    EXCEPT
    SELECT codigo_neg, fecha_corte FROM fund_report
)
