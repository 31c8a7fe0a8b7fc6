-- The report with each row's year and its rank in the report's order.
SELECT *, year(fecha_corte)::INT AS anho,
       rank() OVER (
           ORDER BY fecha_corte, tipo_entidad NULLS FIRST, nombre_tipo_entidad NULLS FIRST,
                    codigo_entidad NULLS FIRST, tipo_patrimonio NULLS FIRST
       ) AS sort_rank
FROM fund_report
