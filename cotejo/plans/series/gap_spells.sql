-- Runs of consecutive skipped days.
SELECT codigo_neg, min(fecha) AS fecha_inicio, max(fecha) AS fecha_fin, count(*)::INT AS calendar_days,
       (count(*) FILTER (is_open))::INT AS business_days,
       row_number() OVER (PARTITION BY codigo_neg ORDER BY count(*) DESC, min(fecha))::INT AS spell_rank
FROM (
    SELECT *, fecha - row_number() OVER (PARTITION BY codigo_neg ORDER BY fecha)::INT AS spell
    FROM skipped_days JOIN calendar_days ON day = fecha
)
GROUP BY codigo_neg, spell
