-- The skipped days on which another fund reported.
SELECT * EXCLUDE (observed), TIMESTAMP '2024-01-12 08:00:00' AS fecha_proceso
FROM skipped_days JOIN series_coverage USING (codigo_neg)
WHERE observed
