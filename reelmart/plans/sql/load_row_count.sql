SELECT table_name, count(content_type) AS nb_lignes
FROM (VALUES ('stg_movies'), ('stg_series')) t(table_name) LEFT JOIN catalogue USING (table_name)
GROUP BY table_name
