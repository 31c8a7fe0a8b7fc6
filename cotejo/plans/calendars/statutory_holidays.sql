-- The statutory holidays of the years 1 to 9999, with Easter by the anonymous Gregorian algorithm (Nature, 1876).
WITH years AS (
    SELECT range AS y FROM range(1, 10000)
), easters AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114 AS n,
           make_date(y, n // 31, n % 31 + 1) AS easter
    FROM years
), movable AS (
    SELECT (y || '-' || unnest(['01-06', '03-19', '06-29', '08-15', '10-12', '11-01', '11-11']))::DATE AS day FROM years
), holidays AS (
    SELECT (y || '-' || unnest(['01-01', '05-01', '07-20', '08-07', '12-08', '12-25']))::DATE AS fecha FROM years
    UNION ALL
    SELECT day + ((8 - isodow(day)) % 7)::INT FROM movable
    UNION ALL
    SELECT easter + unnest([-3, -2, 43, 64, 71]) FROM easters
)
SELECT fecha, year(fecha)::INT AS anho, count(*)::INT AS rule_count FROM holidays GROUP BY ALL
