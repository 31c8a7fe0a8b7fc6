-- The figures of the full audit of 2024-01-12 for each calendar year.
WITH days AS (
    SELECT unnest(generate_series(DATE '2016-01-01', fecha_fin, INTERVAL 1 DAY))::DATE AS day
    FROM daily_windows
    WHERE run_date = DATE '2024-01-12'
)
SELECT year(day)::INT AS anho, min(day) AS fecha_inicio, max(day) AS fecha_fin,
       coalesce(sum(COLUMNS(daily_figures.* EXCLUDE (fecha_corte))), 0)::BIGINT
FROM days LEFT JOIN daily_figures ON fecha_corte = day
GROUP BY anho
