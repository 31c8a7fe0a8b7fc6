-- The rows of both sides under the report's names.
SELECT 'left' AS side, fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, tipo_participa,
       nombre_entidad, vlr_unid, vlr_fondo, num_inver
FROM fund_report
UNION ALL
SELECT 'right', fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion,
       nombre_entidad, valor_unidad, valor_fondo, numero_inversionistas
FROM open_data_normalize
