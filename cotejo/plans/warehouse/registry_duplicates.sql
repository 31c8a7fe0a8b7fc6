-- The complete registry keys listed more than once, with the report rows under them.
WITH repeated AS (
    SELECT tipo_entidad, codigo_entidad, subtipo_patrimonio, codigo_patrimonio, count(*) AS copies,
           count(DISTINCT (nombre_tipo_patrimonio, estado, cerrado, fecha_hasta_trans)) AS variants
    FROM patrimonios_autonomos
    WHERE list_count([tipo_entidad, codigo_entidad, subtipo_patrimonio, codigo_patrimonio]) = 4
    GROUP BY ALL
    HAVING copies > 1
), counted AS (
    SELECT repeated.*, count(fecha_corte) AS report_rows
    FROM repeated
    LEFT JOIN (SELECT *, codigo_neg AS codigo_patrimonio FROM fund_report)
        USING (tipo_entidad, codigo_entidad, subtipo_patrimonio, codigo_patrimonio)
    GROUP BY ALL
)
SELECT *, report_rows - report_rows // copies AS extra_rows FROM counted
