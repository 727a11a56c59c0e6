WITH days AS (
    SELECT DATE '2026-05-01' + n::INTEGER AS ingest_date FROM range(6) r(n)
    UNION
    SELECT ingest_date FROM stored
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY content_type, feed, ingest_date ORDER BY page) AS nth
    FROM stored
)
SELECT feed_key, ingest_date, count(page) AS n_pages, coalesce(max(page), 0) AS last_page,
       last_page - n_pages AS n_missing,
       (min(nth) FILTER (page > nth))::INTEGER AS first_missing,
       count(*) FILTER (timezone('UTC', written_at)::DATE > ingest_date) AS n_late,
       CASE WHEN n_pages = 0 THEN 'absent' WHEN n_missing > 0 THEN 'gaps'
            WHEN n_late > 0 THEN 'late' ELSE 'complete' END AS status
FROM (SELECT * FROM feeds, days) LEFT JOIN numbered USING (content_type, feed, ingest_date)
GROUP BY feed_key, ingest_date
