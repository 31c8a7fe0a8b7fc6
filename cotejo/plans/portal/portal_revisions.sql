-- Each measure of a record that differs from the previous record of the same identity.
SELECT fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion,
       (row_number() OVER versions)::INT AS version_number, registro_id, publicado_en,
       lag(registro_id) OVER versions AS previous_id, lag(publicado_en) OVER versions AS previous_published,
       measure_name, lag(new_value) OVER versions AS old_value, new_value, new_value - old_value AS diferencia
FROM (SELECT DISTINCT * FROM open_data_normalize)
UNPIVOT INCLUDE NULLS (new_value FOR measure_name IN (valor_unidad, valor_fondo, numero_inversionistas))
WINDOW versions AS (
    PARTITION BY fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion, measure_name
    ORDER BY publicado_en, registro_id
)
QUALIFY version_number > 1 AND old_value IS DISTINCT FROM new_value
