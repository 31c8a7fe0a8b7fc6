-- The typed fields that came out null, with their text.
WITH fields AS (
    SELECT registro_id, to_json(raw) AS texts, to_json(typed) AS parsed,
           typed.fecha_corte IS NULL OR typed.codigo_negocio IS NULL AS quarantined,
           unnest(['fecha_corte', 'tipo_entidad', 'codigo_entidad', 'tipo_negocio', 'subtipo_negocio', 'codigo_negocio',
                   'principal_compartimento', 'tipo_participacion', 'valor_unidad', 'valor_fondo',
                   'numero_inversionistas']) AS field_name
    FROM (SELECT DISTINCT * FROM registros_api) raw
    JOIN (SELECT DISTINCT * FROM typed_records) typed USING (registro_id)
)
SELECT registro_id, field_name, texts ->> field_name AS raw_value,
       CASE WHEN raw_value IS NULL THEN 'absent' WHEN regexp_full_match(raw_value, ' *') THEN 'blank'
            ELSE 'malformed' END AS reason,
       quarantined
FROM fields
WHERE (parsed ->> field_name) IS NULL
