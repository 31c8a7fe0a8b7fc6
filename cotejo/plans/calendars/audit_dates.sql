-- For each cut-off date, the business day whose daily window holds it.
SELECT unnest(generate_series(fecha_inicio, fecha_fin, INTERVAL 1 DAY))::DATE AS fecha_corte, run_date AS audit_date
FROM daily_windows
WHERE is_open
