-- The figures of the full audit of 2024-01-12, with the gaps among its own left rows.
WITH run AS (
    SELECT DATE '2016-01-01' AS fecha_inicio, fecha_fin FROM daily_windows WHERE run_date = DATE '2024-01-12'
), filed AS (
    SELECT codigo_neg, dense_rank() OVER (ORDER BY fecha_corte) AS observed_day
    FROM fund_report JOIN run ON fecha_corte BETWEEN fecha_inicio AND fecha_fin
), gaps AS (
    SELECT max(observed_day) - min(observed_day) + 1 - count(DISTINCT observed_day) AS days
    FROM filed
    GROUP BY codigo_neg
)
SELECT fecha_inicio, fecha_fin, coalesce(sum(COLUMNS(daily_figures.* EXCLUDE (fecha_corte))), 0)::BIGINT,
       (SELECT coalesce(sum(days), 0)::BIGINT FROM gaps) AS gap_rows
FROM run LEFT JOIN daily_figures ON fecha_corte BETWEEN fecha_inicio AND fecha_fin
GROUP BY fecha_inicio, fecha_fin
