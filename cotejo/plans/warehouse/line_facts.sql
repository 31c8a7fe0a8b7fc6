-- The facts of the fund report with the attributes of their cell, day and institution.
SELECT d.fecha AS fecha_corte, d.anno, d.nombre_mes,
       i.tipo_entidad, i.nombre_tipo_entidad, i.codigo_entidad, i.nombre_entidad,
       c.nivel4, c.nivel2, valor, cargado_en
FROM insumo_entidad
JOIN tiempo d USING (tie_id)
JOIN entidades i USING (ent_id)
JOIN insumos c USING (inm_id)
WHERE (c.nivel1, c.tipo_informe) = (523, 77)
