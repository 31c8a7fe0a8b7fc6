-- The rows of both sides under the dates and funds whose counts differ.
SELECT side, fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, tipo_participa, vlr_unid, vlr_fondo, num_inver,
       key_difference AS diferencia
FROM counted_rows
WHERE key_difference <> 0
