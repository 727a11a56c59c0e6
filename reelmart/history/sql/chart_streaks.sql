WITH numbered AS (
    SELECT *, max(ingest_date) OVER (PARTITION BY content_type, feed) AS feed_end,
           dense_rank() OVER (PARTITION BY content_type, feed ORDER BY ingest_date)
           - dense_rank() OVER (PARTITION BY content_type, feed, id ORDER BY ingest_date) AS streak
    FROM records
)
SELECT content_type, feed, id, min(ingest_date) AS first_date, max(ingest_date) AS last_date,
       count(DISTINCT ingest_date) AS n_days, min(page) AS best_page,
       last_date = max(feed_end) AS ongoing
FROM numbered
WHERE id IS NOT NULL
GROUP BY content_type, feed, id, streak
