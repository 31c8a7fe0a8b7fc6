-- The records with a readable date and fund, and their lookup columns.
SELECT *, month(fecha_corte)::INT AS mes, year(fecha_corte)::INT AS anho,
       (fecha_corte - DATE '1899-12-30')::INT AS fecha_num, concat(fecha_num, codigo_negocio) AS clave
FROM typed_records
WHERE fecha_corte IS NOT NULL AND codigo_negocio IS NOT NULL
