-- The mode and range of the audit on every day.
SELECT run_date, CASE WHEN NOT is_open THEN 'skip' WHEN isodow(run_date) = 5 THEN 'full' ELSE 'daily' END AS run_mode,
       w.fecha_inicio AS window_start, w.fecha_fin AS window_end,
       CASE run_mode WHEN 'daily' THEN w.fecha_inicio WHEN 'full' THEN DATE '2016-01-01' END AS fecha_inicio,
       CASE WHEN is_open THEN w.fecha_fin END AS fecha_fin
FROM daily_windows w
