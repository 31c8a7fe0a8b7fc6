-- The records of all standing pages, with the last value of each field in any spelling.
WITH unpacked AS (
    SELECT consulta_id, desplazamiento, pagina_id, recibido_en,
           unnest(range(size))::INT AS record_index, unnest(records) AS record
    FROM standing_pages
), named AS (
    SELECT * EXCLUDE (record), list_reverse([lower(name) FOR name IN json_keys(record)]) AS names,
           list_reverse(record ->> '$.*') AS texts
    FROM unpacked
)
SELECT * EXCLUDE (names, texts),
       texts[list_position(names, 'fecha_corte')] AS fecha_corte,
       texts[list_position(names, 'tipo_entidad')] AS tipo_entidad,
       texts[list_position(names, 'nombre_tipo_entidad')] AS nombre_tipo_entidad,
       texts[list_position(names, 'codigo_entidad')] AS codigo_entidad,
       texts[list_position(names, 'nombre_entidad')] AS nombre_entidad,
       texts[list_position(names, 'tipo_negocio')] AS tipo_negocio,
       texts[list_position(names, 'nombre_tipo_patrimonio')] AS nombre_tipo_patrimonio,
       texts[list_position(names, 'subtipo_negocio')] AS subtipo_negocio,
       texts[list_position(names, 'nombre_subtipo_patrimonio')] AS nombre_subtipo_patrimonio,
       texts[list_position(names, 'codigo_negocio')] AS codigo_negocio,
       texts[list_position(names, 'nombre_patrimonio')] AS nombre_patrimonio,
       texts[list_position(names, 'principal_compartimento')] AS principal_compartimento,
       texts[list_position(names, 'tipo_participacion')] AS tipo_participacion,
       texts[list_position(names, 'valor_unidad')] AS valor_unidad,
       texts[list_position(names, 'valor_fondo')] AS valor_fondo,
       texts[list_position(names, 'numero_inversionistas')] AS numero_inversionistas
FROM named
