-- The audit's figures for each cut-off date.
SELECT fecha_corte, count(*) FILTER (side = 'left') AS left_rows, count(*) FILTER (side = 'right') AS right_rows,
       count(DISTINCT codigo_neg) FILTER (key_difference <> 0) AS mismatched_keys,
       count(*) FILTER (c.missing_left) AS missing_left, count(*) FILTER (c.missing_right) AS missing_right
FROM counted_rows c
GROUP BY fecha_corte
