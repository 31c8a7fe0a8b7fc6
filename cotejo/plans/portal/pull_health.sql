-- Each pull's responses, pages and end.
SELECT r.consulta_id, count(*) AS response_count, count(*) - count(good.pagina_id) AS failed_count,
       count(*) FILTER (reached.size > 0) AS page_count, coalesce(sum(reached.size), 0)::BIGINT AS record_count,
       count(standing.pagina_id) - count(reached.pagina_id) AS stray_pages,
       coalesce(bool_or(reached.complete), false) AS complete,
       CASE WHEN bool_or(reached.complete) THEN NULL
            ELSE coalesce(max(reached.desplazamiento + reached.size), 0) END AS resume_offset
FROM paginas_api r
LEFT JOIN good_responses good ON good.pagina_id = r.pagina_id
LEFT JOIN standing_pages standing ON standing.pagina_id = r.pagina_id
LEFT JOIN reached_pages reached ON reached.pagina_id = r.pagina_id
GROUP BY r.consulta_id
