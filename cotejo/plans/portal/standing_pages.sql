-- The latest good response per pull and offset.
SELECT *, len(records) AS size
FROM good_responses
QUALIFY row_number() OVER (PARTITION BY consulta_id, desplazamiento ORDER BY recibido_en DESC, pagina_id DESC) = 1
