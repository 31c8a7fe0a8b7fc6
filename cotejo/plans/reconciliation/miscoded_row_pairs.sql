-- One-sided rows of the same fund and fund value, at most a day apart.
SELECT DISTINCT codigo_neg, vlr_fondo,
       l.fecha_corte AS left_date, l.tipo_entidad AS left_type, l.codigo_entidad AS left_code,
       l.tipo_participa AS left_class,
       r.fecha_corte AS right_date, r.tipo_entidad AS right_type, r.codigo_entidad AS right_code,
       r.tipo_participa AS right_class
FROM counted_rows l JOIN counted_rows r USING (codigo_neg, vlr_fondo)
WHERE l.right_count = 0 AND r.left_count = 0 AND abs(l.fecha_corte - r.fecha_corte) <= 1
