-- The findings of three weekly audits, summarised per date and fund.
SELECT fecha_corte, codigo_neg, min(run_date) AS first_seen, max(run_date) AS last_seen, count(*)::INT AS runs_seen,
       arg_max(diferencia, run_date) AS diferencia,
       CASE WHEN last_seen < DATE '2024-01-26' THEN last_seen + 7 END AS resolved_on
FROM counts_as_of JOIN daily_windows USING (run_date)
WHERE run_date >= DATE '2024-01-12' AND fecha_corte BETWEEN DATE '2016-01-01' AND fecha_fin
  AND left_count <> right_count
GROUP BY fecha_corte, codigo_neg
