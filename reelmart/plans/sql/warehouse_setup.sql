SELECT 'stg_movies' AS table_name, 12 AS n_columns, 0::BIGINT AS n_rows_created,
       count(*) AS nb_lignes
FROM warehouse_movies
UNION ALL
SELECT 'stg_series', 11, 0, count(*) FROM warehouse_series
