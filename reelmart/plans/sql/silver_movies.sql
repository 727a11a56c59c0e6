SELECT * EXCLUDE (origin, object_key, written_at, pos)
FROM loaded
WHERE origin = 'stored' AND content_type = 'movie'
