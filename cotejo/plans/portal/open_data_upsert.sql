-- Per identity, the newest of the published records and the records of complete pulls; a tie keeps the former.
WITH versions AS (
    SELECT * EXCLUDE (registro_id, publicado_en, mes, anho, fecha_num, clave),
           publicado_en AS version_at, true AS stored, [registro_id] AS tie_break
    FROM open_data_normalize
    UNION ALL
    SELECT * EXCLUDE (consulta_id, desplazamiento, record_index, pagina_id, recibido_en),
           recibido_en, false, [consulta_id, desplazamiento + record_index]
    FROM page_records
    WHERE pagina_id IN (SELECT pagina_id FROM reached_pages WHERE complete)
)
SELECT * EXCLUDE (stored, tie_break),
       CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER same_row THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM versions
WINDOW same_row AS (PARTITION BY fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion)
QUALIFY row_number() OVER (same_row ORDER BY version_at DESC, stored DESC, tie_break DESC) = 1
