-- The newest record of each identity.
SELECT * EXCLUDE (mes, anho, fecha_num, clave), count(DISTINCT registro_id) OVER same_row AS version_count,
       min(publicado_en) OVER same_row AS first_published
FROM open_data_normalize
WINDOW same_row AS (PARTITION BY fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion)
QUALIFY row_number() OVER (same_row ORDER BY publicado_en DESC, registro_id DESC) = 1
