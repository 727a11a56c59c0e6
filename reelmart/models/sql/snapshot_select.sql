SELECT object_key, content_type, feed, ingest_date, page
FROM stored
WHERE ingest_date = DATE '2026-05-06'
