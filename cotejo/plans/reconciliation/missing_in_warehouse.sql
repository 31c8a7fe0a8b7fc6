-- The portal rows without a report row, where the portal has more rows.
SELECT *
FROM open_data_normalize r
WHERE EXISTS (
    SELECT 1 FROM reconcile_counts c
    WHERE c.fecha_corte = r.fecha_corte AND c.codigo_neg = r.codigo_negocio AND c.right_count > c.left_count
) AND NOT EXISTS (
    SELECT 1 FROM fund_report l
    WHERE l.fecha_corte = r.fecha_corte AND l.codigo_neg = r.codigo_negocio AND l.tipo_entidad = r.tipo_entidad
      AND l.codigo_entidad = r.codigo_entidad AND l.tipo_participa IS NOT DISTINCT FROM r.tipo_participacion
)
