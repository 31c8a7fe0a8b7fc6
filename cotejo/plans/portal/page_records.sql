-- The readable records of all standing pages, typed by the same rules as the portal's records.
WITH texts AS (
    SELECT consulta_id, desplazamiento, record_index, pagina_id, recibido_en,
           COLUMNS('^nombre_'), trim(fecha_corte, ' ') AS day,
           regexp_extract(COLUMNS('^(tipo|subtipo|codigo|principal)_'), '^ *([0-9]+)(\.0+)? *$', 1),
           regexp_extract(COLUMNS('^(valor|numero)_'), '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1)
    FROM page_texts
), typed AS (
    SELECT consulta_id, desplazamiento, record_index, pagina_id, recibido_en,
           CASE WHEN regexp_matches(day, '^0000|/0000$') THEN NULL
                WHEN regexp_matches(day, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T|$)') THEN try_strptime(day[:10], '%Y-%m-%d')
                WHEN regexp_matches(day, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(day, '%d/%m/%Y')
           END::DATE AS fecha_corte,
           try_cast(tipo_entidad AS INT) AS tipo_entidad, nombre_tipo_entidad,
           try_cast(codigo_entidad AS INT) AS codigo_entidad, nombre_entidad,
           try_cast(tipo_negocio AS INT) AS tipo_negocio, nombre_tipo_patrimonio,
           try_cast(subtipo_negocio AS INT) AS subtipo_negocio, nombre_subtipo_patrimonio,
           try_cast(codigo_negocio AS BIGINT) AS codigo_negocio, nombre_patrimonio,
           try_cast(principal_compartimento AS INT) AS principal_compartimento,
           try_cast(tipo_participacion AS INT) AS tipo_participacion,
           try_cast(valor_unidad AS DECIMAL(28, 6)) AS valor_unidad,
           try_cast(valor_fondo AS DECIMAL(28, 6)) AS valor_fondo,
           try_cast(numero_inversionistas AS DECIMAL(28, 6)) AS numero_inversionistas
    FROM texts
)
SELECT * FROM typed WHERE fecha_corte IS NOT NULL AND codigo_negocio IS NOT NULL
