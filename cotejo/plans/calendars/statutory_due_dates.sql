-- Each term's due date, by numbering every statutory business day of the years 1 to 9999.
WITH open_days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number
    FROM (SELECT DATE '0001-01-01' + range::INT AS day FROM range(DATE '9999-12-31' - DATE '0001-01-01' + 1))
    ANTI JOIN statutory_holidays ON fecha = day
    WHERE isodow(day) <= 5
)
SELECT plazo_id, fecha, dias, due.day AS vencimiento
FROM plazos
ASOF LEFT JOIN open_days given ON fecha <= given.day
LEFT JOIN open_days due ON due.number = CASE WHEN dias >= 0 THEN given.number + dias END
