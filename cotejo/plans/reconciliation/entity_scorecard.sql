-- Matched and one-sided identities at four grains.
WITH identities AS (
    SELECT DISTINCT fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, tipo_participa, left_count, right_count
    FROM counted_rows
), grains AS (
    SELECT *, unnest(['year', 'entity', 'type', 'all']) AS grain FROM identities
)
SELECT grain, CASE WHEN grain <> 'all' THEN g.tipo_entidad END AS tipo_entidad,
       CASE WHEN grain IN ('year', 'entity') THEN g.codigo_entidad END AS codigo_entidad,
       CASE WHEN grain = 'year' THEN year(fecha_corte)::INT END AS anho,
       count(*) FILTER (least(left_count, right_count) > 0) AS matched,
       count(*) FILTER (right_count = 0) AS left_only, count(*) FILTER (left_count = 0) AS right_only,
       count(DISTINCT codigo_neg) AS fund_count,
       count(DISTINCT codigo_neg) FILTER (least(left_count, right_count) = 0) AS affected_funds,
       matched / count(*) AS match_rate
FROM grains g
GROUP BY 1, 2, 3, 4
