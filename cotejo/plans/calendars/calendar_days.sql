-- The days of 1990 to 2069, whether each is a business day, and the business days before it.
SELECT day, is_open, count(*) FILTER (is_open) OVER (ORDER BY day) - is_open::INT AS open_before
FROM (
    SELECT day, isodow(day) <= 5 AND NOT EXISTS (SELECT 1 FROM festivos WHERE fecha = day) AS is_open
    FROM (SELECT unnest(range(DATE '1990-01-01', DATE '2070-01-01', INTERVAL 1 DAY))::DATE AS day)
)
