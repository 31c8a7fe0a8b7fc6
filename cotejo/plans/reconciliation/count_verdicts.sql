-- Totals per verdict, with absent sides told apart.
SELECT verdict AS observacion, count(*) AS key_count,
       sum(left_count)::BIGINT AS left_rows, sum(right_count)::BIGINT AS right_rows
FROM (
    SELECT *, CASE 0 WHEN left_count THEN 'Validar left_count' WHEN right_count THEN 'Validar right_count'
                   ELSE observacion END AS verdict
    FROM reconcile_counts
)
GROUP BY verdict
