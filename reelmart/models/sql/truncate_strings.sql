SELECT * REPLACE (
    left(title, 2000) AS title, left(original_title, 2000) AS original_title,
    left(overview, 2000) AS overview, left(original_language, 2000) AS original_language,
    left(content_type, 2000) AS content_type
)
FROM warehouse_movies
