-- One row per dated line of a fund and matching registry row.
SELECT l.fecha_corte, l.tipo_entidad, l.nombre_tipo_entidad, l.codigo_entidad, l.nombre_entidad,
       l.tipo_patrimonio, r.nombre_tipo_patrimonio, l.subtipo_patrimonio,
       r.estado, MAP {1: 'Activo', 2: 'Liquidación', 3: 'Inactivo'}[r.estado] AS descrip_estado,
       r.cerrado, MAP {0: 'Activo', 1: 'Cerrado'}[r.cerrado] AS descrip_cerrado,
       r.fecha_hasta_trans, if(l.fecha_corte > r.fecha_hasta_trans, 'Cerrado', 'Activo') AS estado_real,
       l.codigo_neg, l.princ_compar, l.tipo_participa,
       -- The investor type of each range of share classes.
       CASE WHEN tipo_participa BETWEEN 100 AND 399 OR tipo_participa BETWEEN 500 AND 599 THEN 'Clientes inversionistas'
            WHEN tipo_participa BETWEEN 400 AND 499 THEN 'Inversionistas institucionales y/o profesionales'
            WHEN tipo_participa BETWEEN 600 AND 699 THEN 'Cuentas omnibus'
            WHEN tipo_participa BETWEEN 700 AND 799 THEN 'Otros inversionistas'
            WHEN tipo_participa BETWEEN 800 AND 899 THEN 'Otros tipos de participaciones'
            ELSE 'NA' END AS descrip_tip_pat,
       rend_abon, precio_cierre, num_unid_d_anterior, vlr_unid, aporte, retiro, anulac, vlr_fondo, num_inver,
       rent_dia, rent_mes, rent_sem, rent_anual
FROM coded_lines l
JOIN patrimonios_autonomos r USING (tipo_entidad, codigo_entidad, subtipo_patrimonio)
WHERE l.codigo_neg = r.codigo_patrimonio AND l.codigo_neg <> 1
