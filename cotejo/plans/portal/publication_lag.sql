-- Business days from cut-off to first publication, per institution and month.
WITH identities AS (
    SELECT fecha_corte, codigo_negocio, tipo_entidad, codigo_entidad, tipo_participacion,
           min(publicado_en)::DATE AS published
    FROM open_data_normalize
    GROUP BY ALL
), lags AS (
    SELECT *, (SELECT count(*) FROM business_days WHERE day >= fecha_corte AND day < published)::INT AS days
    FROM identities
)
SELECT tipo_entidad, codigo_entidad, year(fecha_corte)::INT AS anho, month(fecha_corte)::INT AS mes,
       count(*) AS identity_count, count(*) FILTER (days > 2) AS late_count, avg(days) AS mean_lag,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag, max(days) AS max_lag
FROM lags
GROUP BY ALL
