SELECT * EXCLUDE (origin, object_key, written_at, pos, adult)
FROM loaded
WHERE origin = 'stored' AND content_type = 'series'
