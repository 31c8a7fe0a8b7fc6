-- The business days in each report's span without a readable summary.
WITH due AS (
    SELECT formato, unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM audit_notices
    GROUP BY formato
)
SELECT formato, run_date, coalesce(outcome, 'absent') AS reason, fecha_inicio, fecha_fin
FROM due JOIN daily_windows USING (run_date) LEFT JOIN audit_notices USING (formato, run_date)
WHERE is_open AND reason NOT IN ('clean', 'differences')
