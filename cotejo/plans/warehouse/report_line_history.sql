-- Each line's sums over the facts loaded by each of its load times, where they differ from those before.
WITH facts AS (
    SELECT struct_pack(fecha_corte, anno, nombre_mes, tipo_entidad, nombre_tipo_entidad, codigo_entidad,
                       nombre_entidad, nivel4) AS line, nivel2, valor, cargado_en
    FROM line_facts
), totals AS (
    SELECT line, valid_from, coalesce(nivel2, 0) AS attribute, try_cast(sum(valor) AS DECIMAL(28, 6)) AS total
    FROM facts JOIN (SELECT DISTINCT line, cargado_en AS valid_from FROM facts) USING (line)
    WHERE cargado_en <= valid_from
    GROUP BY ALL
), states AS (
    SELECT line, valid_from, [by_attribute[number::INT] FOR number IN range(1, 19)] AS sums
    FROM (SELECT line, valid_from, map(list(attribute), list(total)) AS by_attribute FROM totals GROUP BY ALL)
), changes AS (
    SELECT * FROM states QUALIFY sums IS DISTINCT FROM lag(sums) OVER (PARTITION BY line ORDER BY valid_from)
)
SELECT line.*, (row_number() OVER in_time)::INT AS version_number, valid_from,
       lead(valid_from) OVER in_time AS valid_to,
       sums[1] AS tipo_neg, sums[2] AS sbtipo_neg, sums[3] AS codigo_neg, sums[4] AS princ_compar,
       sums[5] AS tipo_participa, sums[6] AS rend_abon, sums[7] AS precio_cierre, sums[8] AS num_unid_d_anterior,
       sums[9] AS vlr_unid, sums[10] AS aporte, sums[11] AS retiro, sums[12] AS anulac, sums[13] AS vlr_fondo,
       sums[14] AS num_inver, sums[15] AS rent_dia, sums[16] AS rent_mes, sums[17] AS rent_sem, sums[18] AS rent_anual
FROM changes
WINDOW in_time AS (PARTITION BY line ORDER BY valid_from)
