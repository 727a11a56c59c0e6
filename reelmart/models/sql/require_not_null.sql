SELECT content_type, record_id, id, title, vote_count
FROM delivered
WHERE id IS NOT NULL AND title IS NOT NULL
