-- Each term's range cut into calendar years.
SELECT plazo_id, anho::INT AS anho, greatest(fecha, make_date(anho, 1, 1)) AS fecha_inicio,
       least(fecha_cierre, make_date(anho, 12, 31)) AS fecha_fin, (fecha_fin - fecha_inicio + 1)::INT AS calendar_days
FROM (SELECT *, unnest(generate_series(year(fecha), year(fecha_cierre))) AS anho FROM plazos)
WHERE fecha <= fecha_cierre
