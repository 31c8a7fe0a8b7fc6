-- The report, and the newest portal row of each fund identity that it lacks.
WITH additions AS (
    SELECT * EXCLUDE (registro_id, publicado_en, mes, anho, fecha_num, clave)
             RENAME (tipo_negocio AS tipo_patrimonio, subtipo_negocio AS subtipo_patrimonio,
                     codigo_negocio AS codigo_neg, principal_compartimento AS princ_compar,
                     tipo_participacion AS tipo_participa, valor_unidad AS vlr_unid, valor_fondo AS vlr_fondo,
                     numero_inversionistas AS num_inver)
    FROM (
        SELECT DISTINCT ON (fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion) *
        FROM open_data_normalize
        ORDER BY publicado_en DESC, registro_id DESC
    )
)
SELECT * EXCLUDE (side), side
FROM (
    SELECT *, 'left' AS side FROM fund_report
    UNION ALL BY NAME
    SELECT *, 'right' AS side
    FROM additions r
    WHERE codigo_neg <> 1 AND NOT EXISTS (
        SELECT 1 FROM fund_report l
        WHERE l.fecha_corte = r.fecha_corte AND l.codigo_neg = r.codigo_neg AND l.tipo_entidad = r.tipo_entidad
          AND l.codigo_entidad = r.codigo_entidad AND l.tipo_participa IS NOT DISTINCT FROM r.tipo_participa
    )
)
