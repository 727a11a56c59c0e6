SELECT content_type, id AS content_id, l.object_key, l.pos, l.written_at, count(*) AS n_copies,
       count(DISTINCT d.object_key) AS n_pages
FROM loaded l JOIN decoded d USING (origin, content_type, id)
WHERE origin = 'stored' AND l.vote_average >= 7 AND d.ingest_date = l.ingested_at
GROUP BY ALL
