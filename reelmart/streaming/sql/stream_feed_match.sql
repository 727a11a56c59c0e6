SELECT content_type, ingest_date, id,
       min(landed_at) FILTER (feed = 'popular') AS popular_at,
       min(landed_at) FILTER (feed = 'top_rated') AS top_rated_at,
       greatest(popular_at, top_rated_at) AS matched_at
FROM records
WHERE id IS NOT NULL
GROUP BY content_type, ingest_date, id
HAVING popular_at IS NOT NULL AND top_rated_at IS NOT NULL
