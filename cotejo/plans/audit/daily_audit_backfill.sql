-- The figures of every business day's window that holds rows.
SELECT run_date, fecha_inicio, fecha_fin, sum(COLUMNS(daily_figures.* EXCLUDE (fecha_corte)))::BIGINT
FROM daily_windows JOIN daily_figures ON fecha_corte BETWEEN fecha_inicio AND fecha_fin
WHERE is_open
GROUP BY run_date, fecha_inicio, fecha_fin
