SELECT * EXCLUDE (adult) RENAME (id AS movie_id)
FROM warehouse_movies
WHERE id IS NOT NULL AND title IS NOT NULL AND vote_count >= 10
