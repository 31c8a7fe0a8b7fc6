-- Every field name in the records of good responses, with its spellings and JSON types.
WITH unpacked AS (
    SELECT pagina_id, unnest(range(len(records))) AS place, unnest(records) AS record FROM good_responses
), fields AS (
    SELECT pagina_id, place, unnest(json_keys(record)) AS name, unnest(json_type(record, '$.*')) AS kind FROM unpacked
)
SELECT lower(name) AS field_name, count(DISTINCT (pagina_id, place)) AS present_count,
       (SELECT count(*) FROM unpacked) - present_count AS absent_count,
       count(*) FILTER (kind = 'NULL') AS null_count, count(*) FILTER (kind = 'VARCHAR') AS string_count,
       count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS other_count, count(DISTINCT name) AS spellings
FROM fields
GROUP BY lower(name)
