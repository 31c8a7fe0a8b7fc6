-- Two days' surplus as of their run, and the third day's from all data.
SELECT run_date, strftime(run_date, 'F-523/%Y/01_Enero/%d') AS folder,
       fecha_corte, codigo_neg, left_count, right_count, diferencia
FROM (
    SELECT * FROM counts_as_of WHERE run_date < DATE '2024-01-11'
    UNION ALL BY NAME
    SELECT DATE '2024-01-11' AS run_date, * FROM reconcile_counts
) JOIN daily_windows USING (run_date)
WHERE fecha_corte BETWEEN fecha_inicio AND fecha_fin AND diferencia > 0
