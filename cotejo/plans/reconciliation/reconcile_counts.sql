-- Each side's rows per date and fund, joined.
WITH warehouse AS (
    SELECT fecha_corte, codigo_neg, count(*) AS n FROM fund_report GROUP BY ALL
), portal AS (
    SELECT fecha_corte, codigo_negocio AS codigo_neg, count(*) AS n FROM open_data_normalize GROUP BY ALL
)
SELECT fecha_corte, codigo_neg, concat(fecha_corte - DATE '1899-12-30', codigo_neg) AS clave,
       coalesce(warehouse.n, 0) AS left_count, coalesce(portal.n, 0) AS right_count,
       left_count - right_count AS diferencia, (diferencia <> 0)::INT AS mismatch,
       if(diferencia = 0, 'Sin Diferencia', 'Diferencia') AS validacion,
       CASE sign(diferencia) WHEN 0 THEN 'sin Diferencia'
            WHEN 1 THEN 'El campo left_count tiene mas registros que el right_count'
            ELSE 'El campo right_count tiene mas registros que el left_count' END AS observacion
FROM warehouse FULL JOIN portal USING (fecha_corte, codigo_neg)
