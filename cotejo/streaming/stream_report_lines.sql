-- The report's lines with the number and last load time of their facts.
WITH loads AS (
    SELECT (fecha_corte, anno, nombre_mes, tipo_entidad, nombre_tipo_entidad, codigo_entidad, nombre_entidad, nivel4)
               AS line,
           count(*) AS fact_count, max(cargado_en) AS last_loaded
    FROM line_facts
    GROUP BY ALL
)
SELECT l.*, fact_count, last_loaded,
       list_count([tipo_neg, sbtipo_neg, codigo_neg, princ_compar, tipo_participa, rend_abon, precio_cierre,
                   num_unid_d_anterior, vlr_unid, aporte, retiro, anulac, vlr_fondo, num_inver,
                   rent_dia, rent_mes, rent_sem, rent_anual]) = 18 AS complete
FROM report_lines l
JOIN loads ON line IS NOT DISTINCT FROM
    (fecha_corte, anno, nombre_mes, tipo_entidad, nombre_tipo_entidad, codigo_entidad, nombre_entidad, nivel4)
