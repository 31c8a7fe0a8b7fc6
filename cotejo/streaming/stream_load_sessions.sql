-- Each institution's facts, cut wherever more than 30 minutes pass between two of them.
WITH marked AS (
    SELECT *, cargado_en - lag(cargado_en) OVER (PARTITION BY ent_id ORDER BY cargado_en) > INTERVAL 30 MINUTE AS pause
    FROM insumo_entidad LEFT JOIN tiempo USING (tie_id)
), numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY ent_id ORDER BY cargado_en) AS pauses FROM marked
)
SELECT ent_id, min(cargado_en) AS session_start, max(cargado_en) AS session_end, count(*) AS fact_count,
       min(fecha) AS fecha_minima, max(fecha) AS fecha_maxima
FROM numbered
GROUP BY ent_id, pauses
