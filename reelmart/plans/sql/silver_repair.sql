WITH stored_rows AS (
    SELECT 'movie' AS kind, * FROM warehouse_movies
    UNION ALL BY NAME
    SELECT 'series' AS kind, * FROM warehouse_series
), placed AS (
    SELECT *, row_number() OVER best_first AS place, rank() OVER best_first AS standing
    FROM stored_rows
    WINDOW best_first AS (
        PARTITION BY kind, id, title IS NULL
        ORDER BY ingested_at DESC, vote_count DESC, title, original_title, overview, release_date,
                 vote_average, popularity, adult, original_language, content_type
    )
)
SELECT kind AS content_type, id, title, vote_average, vote_count, popularity, ingested_at,
       CASE WHEN id IS NULL THEN 'null_id' WHEN title IS NULL THEN 'null_title'
            WHEN place = 1 THEN 'kept' WHEN standing = 1 THEN 'repeat'
            ELSE 'superseded' END AS outcome
FROM placed
