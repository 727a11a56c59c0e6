SELECT table_name, count(content_id) AS nb_lignes
FROM (VALUES ('stg_movies', 'movie'), ('stg_series', 'series')) v(table_name, content_type)
LEFT JOIN staged USING (content_type)
GROUP BY table_name
