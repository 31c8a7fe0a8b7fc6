-- The funds still due to report after their last date.
WITH last_rows AS (
    SELECT *, max(fecha_corte) OVER () AS horizon
    FROM fund_report
    QUALIFY fecha_corte = max(fecha_corte) OVER (PARTITION BY codigo_neg)
)
SELECT codigo_neg, fecha_corte AS fecha_maxima,
       if(bool_or(fecha_hasta_trans IS NULL), horizon, least(horizon, max(fecha_hasta_trans))) AS due_until,
       (due_until - fecha_corte)::INT AS silent_days
FROM last_rows
GROUP BY codigo_neg, fecha_corte, horizon
HAVING due_until > fecha_corte
