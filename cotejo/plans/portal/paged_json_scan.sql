-- The text records of the pages reached.
SELECT t.consulta_id, t.desplazamiento + record_index AS posicion, complete,
       t.* EXCLUDE (consulta_id, desplazamiento, pagina_id, record_index)
FROM page_texts t JOIN reached_pages USING (pagina_id)
