SELECT * RENAME (id AS series_id)
FROM warehouse_series
WHERE id IS NOT NULL AND title IS NOT NULL AND vote_count >= 10
