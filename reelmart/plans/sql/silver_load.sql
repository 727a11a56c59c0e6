SELECT if(content_type = 'movie', 'stg_movies', 'stg_series') AS table_name, count(*) AS n_pages,
       sum(n_results)::BIGINT AS n_records,
       (SELECT count(*) FROM loaded l WHERE origin = 'stored' AND l.content_type = p.content_type)
           AS nb_lignes
FROM stored_pages p
WHERE ingest_date = DATE '2026-05-06'
GROUP BY content_type
