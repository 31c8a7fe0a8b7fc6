-- The pages that a walk from offset 0 comes to, and whether it ends at an empty one.
WITH RECURSIVE walk AS (
    SELECT pagina_id, consulta_id, desplazamiento, size FROM standing_pages WHERE desplazamiento = 0
    UNION ALL
    SELECT p.pagina_id, p.consulta_id, p.desplazamiento, p.size
    FROM walk w JOIN standing_pages p ON p.consulta_id = w.consulta_id AND p.desplazamiento = w.desplazamiento + w.size
    WHERE w.size > 0
)
SELECT *, min(size) OVER (PARTITION BY consulta_id) = 0 AS complete FROM walk
