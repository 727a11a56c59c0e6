SELECT content_type, feed, ingest_date, page, pos, id, title
FROM decoded
WHERE origin = 'stored' AND film
