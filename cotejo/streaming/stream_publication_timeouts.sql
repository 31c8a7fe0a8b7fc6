-- The announced fund days published late or never.
WITH announced AS (
    SELECT fecha AS fecha_corte, try_cast(valor AS BIGINT) AS codigo_neg, min(cargado_en) AS loaded_at
    FROM insumo_entidad JOIN insumos USING (inm_id) JOIN tiempo USING (tie_id)
    WHERE nivel1 = 523 AND tipo_informe = 77 AND nivel2 = 3 AND valor % 1 = 0
    GROUP BY ALL
), published AS (
    SELECT fecha_corte, codigo_negocio AS codigo_neg, min(publicado_en) AS published_at
    FROM open_data_normalize
    GROUP BY ALL
)
SELECT *, if(published_at IS NULL, 'never', 'late') AS outcome
FROM announced LEFT JOIN published USING (fecha_corte, codigo_neg)
WHERE fecha_corte IS NOT NULL AND codigo_neg <> 1 AND coalesce(published_at > loaded_at + INTERVAL 72 HOUR, true)
