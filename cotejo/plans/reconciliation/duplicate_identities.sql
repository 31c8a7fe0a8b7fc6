-- The identities that a side holds more than once.
SELECT side, fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, tipo_participa,
       count(*) AS copies, count(DISTINCT [vlr_unid, vlr_fondo, num_inver]) AS variants
FROM both_sides
GROUP BY ALL
HAVING copies > 1
