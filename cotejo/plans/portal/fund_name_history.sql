-- Runs of a fund's successive named days with the same name.
WITH daily AS (
    SELECT codigo_negocio, fecha_corte, last(nombre_patrimonio ORDER BY publicado_en, registro_id) AS name
    FROM open_data_normalize
    WHERE length(nombre_patrimonio) > 0 AND codigo_negocio <> 1
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY codigo_negocio ORDER BY fecha_corte)
              - row_number() OVER (PARTITION BY codigo_negocio, name ORDER BY fecha_corte) AS run
    FROM daily
)
SELECT codigo_negocio, min(fecha_corte) AS valid_from,
       lead(min(fecha_corte)) OVER (PARTITION BY codigo_negocio ORDER BY min(fecha_corte)) - 1 AS valid_to,
       name AS nombre_patrimonio, count(*) AS day_count
FROM numbered
GROUP BY codigo_negocio, name, run
