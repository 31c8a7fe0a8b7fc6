-- The registry keys that dated lines use and the registry lacks.
WITH used AS (
    SELECT tipo_entidad, codigo_entidad, subtipo_patrimonio, codigo_neg,
           count(*) AS line_count, min(fecha_corte) AS fecha_minima, max(fecha_corte) AS fecha_maxima
    FROM coded_lines
    WHERE codigo_neg IS DISTINCT FROM 1
    GROUP BY ALL
), compared AS (
    SELECT u.*, count(r.codigo_patrimonio) AS same_fund,
           count(*) FILTER (r.tipo_entidad = u.tipo_entidad AND r.codigo_entidad = u.codigo_entidad) AS same_holder,
           count(*) FILTER (r.tipo_entidad = u.tipo_entidad AND r.codigo_entidad = u.codigo_entidad
                            AND r.subtipo_patrimonio = u.subtipo_patrimonio) AS same_key
    FROM used u LEFT JOIN patrimonios_autonomos r ON r.codigo_patrimonio = u.codigo_neg
    GROUP BY ALL
)
SELECT tipo_entidad, codigo_entidad, subtipo_patrimonio, codigo_neg,
       CASE WHEN list_count([tipo_entidad, codigo_entidad, subtipo_patrimonio, codigo_neg]) < 4 THEN 'incomplete_key'
            WHEN same_holder > 0 THEN 'other_subtype'
            WHEN same_fund > 0 THEN 'other_entity'
            ELSE 'unknown_fund' END AS reason,
       line_count, fecha_minima, fecha_maxima
FROM compared
WHERE same_key = 0
