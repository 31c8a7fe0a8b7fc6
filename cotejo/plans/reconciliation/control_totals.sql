-- Rows and fund value of both sides per date and investor type.
SELECT fecha_corte,
       -- The investor type of each range of share classes.
       CASE WHEN tipo_participa BETWEEN 100 AND 399 OR tipo_participa BETWEEN 500 AND 599 THEN 'Clientes inversionistas'
            WHEN tipo_participa BETWEEN 400 AND 499 THEN 'Inversionistas institucionales y/o profesionales'
            WHEN tipo_participa BETWEEN 600 AND 699 THEN 'Cuentas omnibus'
            WHEN tipo_participa BETWEEN 700 AND 799 THEN 'Otros inversionistas'
            WHEN tipo_participa BETWEEN 800 AND 899 THEN 'Otros tipos de participaciones'
            ELSE 'NA' END AS descrip_tip_pat,
       count(*) FILTER (side = 'left') AS left_rows, count(*) FILTER (side = 'right') AS right_rows,
       coalesce(sum(vlr_fondo) FILTER (side = 'left'), 0) AS left_total,
       coalesce(sum(vlr_fondo) FILTER (side = 'right'), 0) AS right_total,
       left_total - right_total AS diferencia
FROM both_sides
WHERE codigo_neg <> 1
GROUP BY 1, 2
