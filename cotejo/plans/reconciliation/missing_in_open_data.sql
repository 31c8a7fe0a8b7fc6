-- The report rows without a portal row, where the warehouse has more rows.
SELECT l.*, month(fecha_corte)::INT AS mes, year(fecha_corte)::INT AS anho,
       (fecha_corte - DATE '1899-12-30')::INT AS fecha_num, clave
FROM fund_report l JOIN reconcile_counts USING (fecha_corte, codigo_neg)
WHERE left_count > right_count AND NOT EXISTS (
    SELECT 1 FROM open_data_normalize r
    WHERE l.fecha_corte = r.fecha_corte AND l.codigo_neg = r.codigo_negocio AND l.tipo_entidad = r.tipo_entidad
      AND l.codigo_entidad = r.codigo_entidad AND l.tipo_participa IS NOT DISTINCT FROM r.tipo_participacion
)
