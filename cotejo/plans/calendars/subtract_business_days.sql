-- The business day that lies a term's days before its date.
SELECT plazo_id, fecha, dias, earlier.day AS fecha_previa
FROM plazos
LEFT JOIN calendar_days given ON given.day = fecha
LEFT JOIN business_days earlier ON earlier.number = CASE WHEN dias >= 1 THEN given.open_before - dias END
