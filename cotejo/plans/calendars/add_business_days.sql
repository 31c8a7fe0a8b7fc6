-- Each term's due date.
SELECT plazo_id, fecha, dias, due.day AS vencimiento
FROM plazos
LEFT JOIN calendar_days given ON given.day = fecha
LEFT JOIN business_days due ON due.number = CASE WHEN dias >= 0 THEN given.open_before + dias END
