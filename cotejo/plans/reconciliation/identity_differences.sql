-- The identities whose counts differ.
SELECT DISTINCT fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, tipo_participa, left_count, right_count,
       CASE 0 WHEN right_count THEN 'left_only' WHEN left_count THEN 'right_only' ELSE 'copies' END AS kind,
       key_difference, NOT (missing_left OR missing_right) AS hidden
FROM counted_rows
WHERE left_count <> right_count
