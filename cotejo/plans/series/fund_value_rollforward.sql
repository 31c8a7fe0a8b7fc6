-- Each share class's monthly flows between its opening and closing value.
WITH days AS (
    SELECT codigo_neg, tipo_participa, fecha_corte, vlr_fondo, coalesce(rend_abon, 0) AS yield,
           coalesce(aporte, 0) AS paid_in, coalesce(retiro, 0) AS paid_out, coalesce(anulac, 0) AS annulled
    FROM fund_report
    QUALIFY row_number() OVER (
        PARTITION BY codigo_neg, tipo_participa, fecha_corte
        ORDER BY vlr_fondo DESC NULLS LAST, yield DESC, paid_in DESC, paid_out DESC, annulled DESC
    ) = 1
), months AS (
    SELECT codigo_neg, tipo_participa, year(fecha_corte)::INT AS anho, month(fecha_corte)::INT AS mes,
           count(*) AS day_count, sum(yield) AS rend_abon, sum(paid_in) AS aporte, sum(paid_out) AS retiro,
           sum(annulled) AS anulac, max(fecha_corte) AS closing_date,
           last(vlr_fondo ORDER BY fecha_corte) AS closing_value
    FROM days
    GROUP BY ALL
)
SELECT codigo_neg, tipo_participa, anho, mes, day_count, lag(closing_date) OVER by_month AS opening_date,
       lag(closing_value) OVER by_month AS opening_value, rend_abon, aporte, retiro, anulac, closing_date,
       closing_value, closing_value - opening_value - rend_abon - aporte + retiro + anulac AS unexplained
FROM months
WINDOW by_month AS (PARTITION BY codigo_neg, tipo_participa ORDER BY anho, mes)
