-- All skipped days, with the portal's rows for them.
SELECT codigo_neg, fecha, observed, is_open AS es_habil,
       (SELECT count(*) FROM open_data_normalize WHERE fecha_corte = fecha AND codigo_negocio = codigo_neg)
           AS right_count
FROM skipped_days JOIN calendar_days ON day = fecha
