-- One row per filed line, with the sum of each attribute.
SELECT fecha_corte, anno, nombre_mes, tipo_entidad, nombre_tipo_entidad, codigo_entidad, nombre_entidad, nivel4,
       sums[1] AS tipo_neg, sums[2] AS sbtipo_neg, sums[3] AS codigo_neg, sums[4] AS princ_compar,
       sums[5] AS tipo_participa, sums[6] AS rend_abon, sums[7] AS precio_cierre, sums[8] AS num_unid_d_anterior,
       sums[9] AS vlr_unid, sums[10] AS aporte, sums[11] AS retiro, sums[12] AS anulac, sums[13] AS vlr_fondo,
       sums[14] AS num_inver, sums[15] AS rent_dia, sums[16] AS rent_mes, sums[17] AS rent_sem, sums[18] AS rent_anual
FROM (
    SELECT * EXCLUDE (attribute, total), map(list(attribute), list(total)) AS sums
    FROM (
        SELECT * EXCLUDE (nivel2, valor, cargado_en), coalesce(nivel2, 0) AS attribute,
               try_cast(sum(valor) AS DECIMAL(28, 6)) AS total
        FROM line_facts
        GROUP BY ALL
    )
    GROUP BY ALL
)
