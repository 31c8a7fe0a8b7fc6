-- The lines on which some attribute has no value, or more than one.
WITH filled AS (
    SELECT * EXCLUDE (nivel2, valor, cargado_en), list(CASE WHEN valor IS NOT NULL THEN nivel2 END) AS codes
    FROM line_facts
    GROUP BY ALL
), counted AS (
    SELECT * EXCLUDE (codes), [len([c FOR c IN codes IF c = n]) FOR n IN range(1, 19)] AS counts FROM filled
)
SELECT * EXCLUDE (counts),
       array_to_string([n FOR n IN range(1, 19) IF counts[n] = 0], ',') AS absent_codes,
       array_to_string([n FOR n IN range(1, 19) IF counts[n] > 1], ',') AS repeated_codes,
       list_sum(counts)::BIGINT AS fact_count
FROM counted
WHERE list_distinct(counts) <> [1]
