-- The ids that facts use and their dimension does not list.
SELECT dimension, missing_id, count(*) AS fact_count, sum(valor) AS valor_total,
       min(cargado_en) AS first_loaded, max(cargado_en) AS last_loaded
FROM (
    SELECT 'insumos' AS dimension, inm_id AS missing_id, * FROM insumo_entidad ANTI JOIN insumos USING (inm_id)
    UNION ALL
    SELECT 'tiempo', tie_id, * FROM insumo_entidad ANTI JOIN tiempo USING (tie_id)
    UNION ALL
    SELECT 'entidades', ent_id, * FROM insumo_entidad ANTI JOIN entidades USING (ent_id)
)
GROUP BY ALL
