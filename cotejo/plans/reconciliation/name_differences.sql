-- The different names that the sides give an institution on the same day.
WITH names AS (
    SELECT DISTINCT side, fecha_corte, tipo_entidad, codigo_entidad, nombre_entidad AS name,
           replace(lower(strip_accents(nombre_entidad)), ' ', '') AS folded
    FROM both_sides
)
SELECT tipo_entidad, codigo_entidad, l.name AS left_name, r.name AS right_name,
       CASE l.folded = r.folded WHEN true THEN 'cosmetic' WHEN false THEN 'different' ELSE 'absent' END AS kind,
       count(*) AS day_count, min(fecha_corte) AS fecha_minima, max(fecha_corte) AS fecha_maxima
FROM names l JOIN names r USING (fecha_corte, tipo_entidad, codigo_entidad)
WHERE l.side = 'left' AND r.side = 'right' AND l.name IS DISTINCT FROM r.name
GROUP BY ALL
