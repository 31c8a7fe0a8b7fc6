-- The filings with a fact loaded after the day of their audit.
WITH filings AS (
    SELECT t.fecha AS fecha_corte, ent_id, audit_date, count(*) AS fact_count,
           count(*) FILTER (cargado_en::DATE > audit_date) AS late_count, max(cargado_en) AS last_loaded
    FROM insumo_entidad
    JOIN insumos USING (inm_id)
    JOIN tiempo t USING (tie_id)
    JOIN audit_dates a ON a.fecha_corte = t.fecha
    WHERE nivel1 = 523 AND tipo_informe = 77
    GROUP BY ALL
)
SELECT filings.*, fridays.day AS review_date
FROM filings
ASOF LEFT JOIN (SELECT day FROM business_days WHERE isodow(day) = 5) fridays ON last_loaded::DATE < fridays.day
WHERE late_count > 0
