-- What to insert, update, delete or review so that the portal agrees with the warehouse.
WITH filed AS (
    SELECT *, count(*) OVER (PARTITION BY identity) AS variants
    FROM (
        SELECT DISTINCT struct_pack(fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, tipo_participa) AS identity,
               struct_pack(vlr_unid, vlr_fondo, num_inver) AS figures
        FROM fund_report
    )
), records AS (
    SELECT *, row_number() OVER (PARTITION BY identity ORDER BY publicado_en DESC, registro_id DESC) AS age
    FROM (
        SELECT DISTINCT registro_id, publicado_en,
               struct_pack(fecha_corte, codigo_neg := codigo_negocio, tipo_entidad, codigo_entidad,
                           tipo_participa := tipo_participacion) AS identity,
               {vlr_unid: valor_unidad, vlr_fondo: valor_fondo, num_inver: numero_inversionistas} AS published
        FROM open_data_normalize
        WHERE codigo_negocio <> 1
    )
), repairs AS (
    SELECT DISTINCT identity, NULL::BIGINT AS registro_id, 'review' AS repair_action, NULL AS figures
    FROM filed WHERE variants > 1
    UNION ALL
    SELECT identity, NULL, 'insert', figures FROM filed ANTI JOIN records USING (identity) WHERE variants = 1
    UNION ALL
    SELECT identity, registro_id, 'update', figures FROM filed JOIN records USING (identity)
    WHERE variants = 1 AND age = 1 AND figures IS DISTINCT FROM published
    UNION ALL
    SELECT identity, registro_id, 'delete', NULL FROM records LEFT JOIN filed USING (identity)
    WHERE variants IS NULL OR (variants = 1 AND age > 1)
)
SELECT identity.*, registro_id, repair_action, figures.* FROM repairs
