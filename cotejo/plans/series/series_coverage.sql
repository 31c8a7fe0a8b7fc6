-- Each fund's span and the days seen in it.
SELECT codigo_neg, min(fecha_corte) AS fecha_minima, max(fecha_corte) AS fecha_maxima,
       count(DISTINCT fecha_corte) AS cantidad, fecha_maxima - fecha_minima + 1 AS r_teoricos,
       r_teoricos - cantidad AS diferencia
FROM fund_report
GROUP BY codigo_neg
