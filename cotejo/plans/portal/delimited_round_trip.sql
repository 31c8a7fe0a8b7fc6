-- The raw records, with empty text as null.
SELECT registro_id, nullif(COLUMNS(* EXCLUDE (registro_id, publicado_en)), ''), publicado_en FROM registros_api
