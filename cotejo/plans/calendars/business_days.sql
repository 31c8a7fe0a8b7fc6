-- The business days, numbered.
SELECT day, open_before AS number FROM calendar_days WHERE is_open
