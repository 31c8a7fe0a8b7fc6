-- The first cause that applies to each identity that only the portal has.
SELECT DISTINCT fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, tipo_participa, right_count,
       CASE WHEN codigo_neg = 1 THEN 'excluded_fund'
            WHEN EXISTS (
                SELECT 1 FROM coded_lines l
                WHERE l.fecha_corte = r.fecha_corte AND l.codigo_neg = r.codigo_neg
                  AND (l.tipo_entidad, l.codigo_entidad, l.tipo_participa)
                      IS NOT DISTINCT FROM (r.tipo_entidad, r.codigo_entidad, r.tipo_participa)
            ) THEN 'unregistered'
            WHEN fecha_corte NOT IN (SELECT fecha_corte FROM fund_report) THEN 'day_absent'
            WHEN NOT EXISTS (
                SELECT 1 FROM fund_report l WHERE l.fecha_corte = r.fecha_corte AND l.codigo_neg = r.codigo_neg
            ) THEN 'fund_day_absent'
            WHEN EXISTS (
                SELECT 1 FROM fund_report l
                WHERE l.fecha_corte = r.fecha_corte AND l.codigo_neg = r.codigo_neg
                  AND l.tipo_participa IS NOT DISTINCT FROM r.tipo_participa
            ) THEN 'other_entity'
            ELSE 'class_absent' END AS cause
FROM counted_rows r
WHERE left_count = 0
