-- The audit's figures, counted from the lists that they stand for.
SELECT (SELECT count(*) FROM fund_report) AS left_rows,
       (SELECT count(*) FROM open_data_normalize) AS right_rows,
       (SELECT count(*) FROM reconcile_counts WHERE mismatch = 1) AS mismatched_keys,
       (SELECT count(*) FROM missing_in_warehouse) AS missing_left,
       (SELECT count(*) FROM missing_in_open_data) AS missing_right
