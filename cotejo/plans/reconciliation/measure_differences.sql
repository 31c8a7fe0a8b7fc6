-- The measures that differ between the two rows of an identity held once by each side.
WITH figures AS (
    SELECT *, unnest(['vlr_unid', 'vlr_fondo', 'num_inver']) AS measure_name,
           unnest([vlr_unid, vlr_fondo, num_inver]) AS figure
    FROM counted_rows
    WHERE left_count = 1 AND right_count = 1
)
SELECT fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, l.tipo_participa, measure_name,
       l.figure AS left_value, r.figure AS right_value, (l.figure - r.figure)::DECIMAL(29, 6) AS diferencia
FROM figures l JOIN figures r USING (fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, measure_name)
WHERE l.side = 'left' AND r.side = 'right' AND l.tipo_participa IS NOT DISTINCT FROM r.tipo_participa
  AND l.figure IS DISTINCT FROM r.figure
