-- The responses with status 200 and an array of objects, with those objects.
SELECT * EXCLUDE (body), json_extract(body, '$[*]') AS records
FROM (SELECT *, CASE WHEN json_valid(cuerpo) THEN cuerpo END AS body FROM paginas_api WHERE estado_http = 200)
WHERE json_type(body) = 'ARRAY' AND [kind FOR kind IN json_type(body, '$[*]') IF kind <> 'OBJECT'] = []
