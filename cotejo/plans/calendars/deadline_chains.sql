-- Due dates worked out from the roots down, one extension at a time.
WITH RECURSIVE chained AS (
    SELECT plazo_id, plazo_id AS root_id, 0 AS depth, vencimiento
    FROM add_business_days JOIN plazos USING (plazo_id)
    WHERE plazo_previo_id IS NULL
    UNION ALL
    SELECT term.plazo_id, root_id, depth + 1, due.day
    FROM chained previous
    JOIN plazos term ON term.plazo_previo_id = previous.plazo_id
    LEFT JOIN business_days since ON since.day = previous.vencimiento
    LEFT JOIN business_days due ON due.number = CASE WHEN term.dias >= 0 THEN since.number + term.dias END
)
SELECT plazo_id, root_id, depth, vencimiento FROM plazos LEFT JOIN chained USING (plazo_id)
