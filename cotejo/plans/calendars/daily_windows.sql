-- The cut-off dates that a daily audit on each day would cover.
SELECT run.day AS run_date, run.is_open, third.day + 1 AS fecha_inicio, second.day AS fecha_fin
FROM calendar_days run
JOIN business_days second ON second.number = run.open_before - 2
JOIN business_days third ON third.number = run.open_before - 3
