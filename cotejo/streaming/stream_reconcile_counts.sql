-- The dates and funds whose counts differ.
SELECT fecha_corte, codigo_neg, left_count, right_count, diferencia FROM reconcile_counts WHERE mismatch = 1
