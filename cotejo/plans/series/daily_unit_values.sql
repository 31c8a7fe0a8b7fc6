-- The greatest unit value of each share class and day, numbered within the class.
SELECT codigo_neg, tipo_participa, fecha_corte, max(vlr_unid) AS vlr_unid,
       row_number() OVER (PARTITION BY codigo_neg, tipo_participa ORDER BY fecha_corte) AS place
FROM fund_report
WHERE tipo_participa IS NOT NULL AND vlr_unid IS NOT NULL
GROUP BY codigo_neg, tipo_participa, fecha_corte
