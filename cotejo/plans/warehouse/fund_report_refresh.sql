-- The report, marking the cut-off dates that gained facts from 2024 on.
SELECT *, EXISTS (
    SELECT 1
    FROM insumo_entidad JOIN insumos USING (inm_id) JOIN tiempo USING (tie_id)
    WHERE nivel1 = 523 AND tipo_informe = 77 AND cargado_en >= TIMESTAMP '2024-01-01' AND fecha = fecha_corte
) AS refreshed
FROM fund_report
