-- The statutory holidays of the years in use and of those next to them.
SELECT * FROM statutory_holidays
WHERE anho IN (SELECT unnest([year(fecha) - 1, year(fecha), year(fecha) + 1]) FROM tiempo)
