-- Terms met and missed per institution and year due.
WITH terms AS (
    SELECT ent_id, vencimiento, fecha_cierre,
           (SELECT count(*) FROM business_days WHERE day > vencimiento AND day <= fecha_cierre) AS delay
    FROM add_business_days JOIN plazos USING (plazo_id)
    WHERE vencimiento IS NOT NULL
)
SELECT ent_id, year(vencimiento)::INT AS anho, count(*) AS term_count, count(*) - count(fecha_cierre) AS open_count,
       count(*) FILTER (fecha_cierre <= vencimiento) AS on_time_count,
       count(*) FILTER (fecha_cierre > vencimiento) AS late_count,
       sum(delay)::BIGINT AS total_delay, max(delay)::INT AS max_delay
FROM terms
GROUP BY ALL
