SELECT * RENAME (id AS content_id)
FROM (
    SELECT 'stg_movies' AS view_name, * EXCLUDE (adult) FROM warehouse_movies
    UNION ALL
    SELECT 'stg_series', * FROM warehouse_series
)
WHERE id IS NOT NULL AND title IS NOT NULL AND vote_count >= 10
