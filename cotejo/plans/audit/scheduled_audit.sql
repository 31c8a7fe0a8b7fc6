-- The outcome of each day from 2024-01-06 through 2024-01-12.
WITH runs AS (
    SELECT run_date, run_mode, fecha_inicio, fecha_fin,
           CASE WHEN run_mode <> 'skip' THEN coalesce(sum(COLUMNS('^(mismatched|missing)_')), 0)::BIGINT END
    FROM audit_plan LEFT JOIN daily_figures ON fecha_corte BETWEEN fecha_inicio AND fecha_fin
    WHERE run_date BETWEEN DATE '2024-01-06' AND DATE '2024-01-12'
    GROUP BY run_date, run_mode, fecha_inicio, fecha_fin
)
SELECT *, CASE WHEN run_mode = 'full' THEN (SELECT gap_rows FROM full_history_figures) END AS gap_rows,
       mismatched_keys = 0 AS clean
FROM runs
