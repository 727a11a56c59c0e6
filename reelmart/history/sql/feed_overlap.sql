SELECT content_type, ingest_date,
       count(DISTINCT id) FILTER (feed = 'popular') AS n_popular,
       count(DISTINCT id) FILTER (feed = 'top_rated') AS n_top_rated,
       n_popular + n_top_rated - count(DISTINCT id) AS n_both,
       n_both / count(DISTINCT id) AS overlap
FROM records
WHERE id IS NOT NULL AND feed IN ('popular', 'top_rated')
GROUP BY content_type, ingest_date
