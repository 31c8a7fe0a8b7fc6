-- Unit values more than twice or less than half the median of their neighbourhood.
SELECT codigo_neg, tipo_participa, own.fecha_corte, own.vlr_unid,
       list(near.vlr_unid ORDER BY near.vlr_unid)[(count(*) + 1) // 2] AS local_median
FROM daily_unit_values own JOIN daily_unit_values near USING (codigo_neg, tipo_participa)
WHERE abs(own.place - near.place) <= 3
GROUP BY codigo_neg, tipo_participa, own.fecha_corte, own.vlr_unid
HAVING count(*) >= 3 AND local_median > 0 AND (own.vlr_unid > 2 * local_median OR 2 * own.vlr_unid < local_median)
