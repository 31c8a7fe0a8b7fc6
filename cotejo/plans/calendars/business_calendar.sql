-- The dates of the time dimension with their flags, parts and labels.
SELECT day AS fecha, is_open AS es_habil, (open_before - min(open_before) OVER ())::INT AS business_ordinal,
       year(day)::INT AS anho, month(day)::INT AS mes, dayofmonth(day)::INT AS dia, isodow(day)::INT - 1 AS dia_semana,
       (day - DATE '1899-12-30')::INT AS fecha_num,
       strftime(day, '%d/%m/%Y') AS fecha_texto, strftime(day, '%Y%m%d') AS sello,
       strftime(day, '%m_') || ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
                                'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(day)] AS mes_etiqueta
FROM calendar_days
WHERE day IN (SELECT fecha FROM tiempo)
