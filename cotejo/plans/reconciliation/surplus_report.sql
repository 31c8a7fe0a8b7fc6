-- The dates and funds with more rows in the warehouse.
SELECT strftime(fecha_corte, '%d/%m/%Y') AS fecha_corte, codigo_neg, left_count, right_count, diferencia
FROM reconcile_counts
WHERE left_count > right_count
