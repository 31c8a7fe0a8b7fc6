-- The readable records of the standing pages.
SELECT * EXCLUDE (recibido_en) FROM page_records
