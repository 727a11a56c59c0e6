SELECT content_type, feed, ingest_date, count(DISTINCT page) AS n_pages,
       count(*) FILTER (results IS NULL) AS n_quarantined, count(pos) AS n_records,
       count(DISTINCT id) AS n_ids
FROM stored_pages LEFT JOIN decoded USING (origin, content_type, feed, ingest_date, page)
GROUP BY ALL
