-- The dated lines with their codes as integers; a code that is no whole number of its type is null.
SELECT * EXCLUDE (tipo_neg, sbtipo_neg, codigo_neg, princ_compar, tipo_participa),
       CASE WHEN l.tipo_neg % 1 = 0 THEN try_cast(l.tipo_neg AS INT) END AS tipo_patrimonio,
       CASE WHEN l.sbtipo_neg % 1 = 0 THEN try_cast(l.sbtipo_neg AS INT) END AS subtipo_patrimonio,
       CASE WHEN l.codigo_neg % 1 = 0 THEN try_cast(l.codigo_neg AS BIGINT) END AS codigo_neg,
       CASE WHEN l.princ_compar % 1 = 0 THEN try_cast(l.princ_compar AS INT) END AS princ_compar,
       CASE WHEN l.tipo_participa % 1 = 0 THEN try_cast(l.tipo_participa AS INT) END AS tipo_participa
FROM report_lines l
WHERE fecha_corte IS NOT NULL
