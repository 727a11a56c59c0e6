SELECT table_name, 'id' AS column_name, id, title, original_title, vote_count, ingested_at
FROM catalogue WHERE id IS NULL
UNION ALL
SELECT table_name, 'title', id, title, original_title, vote_count, ingested_at
FROM catalogue WHERE title IS NULL
