-- Runs of consecutive days with differences of one sign.
WITH marked AS (
    SELECT *, (lag(fecha_corte) OVER by_date + 1, sign(lag(diferencia) OVER by_date))
              IS DISTINCT FROM (fecha_corte, sign(diferencia)) AS starts
    FROM reconcile_counts
    WHERE mismatch = 1
    WINDOW by_date AS (PARTITION BY codigo_neg ORDER BY fecha_corte)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY codigo_neg ORDER BY fecha_corte) AS streak FROM marked
)
SELECT codigo_neg, min(fecha_corte) AS fecha_inicio, max(fecha_corte) AS fecha_fin, count(*)::INT AS day_count,
       if(sum(diferencia) > 0, 'left', 'right') AS larger_side, sum(diferencia)::BIGINT AS diferencia
FROM numbered
GROUP BY codigo_neg, streak
