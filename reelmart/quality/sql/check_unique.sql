SELECT table_name, id, count(*) AS n_records, count(DISTINCT silver) AS n_variants,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (
    SELECT 'stg_movies' AS table_name, * FROM warehouse_movies
    UNION ALL BY NAME
    SELECT 'stg_series' AS table_name, * FROM warehouse_series
) silver
WHERE id IS NOT NULL
GROUP BY table_name, id
HAVING count(*) > 1
