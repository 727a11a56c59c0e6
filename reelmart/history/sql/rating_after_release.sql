WITH targets AS (
    SELECT content_type, id, unnest([7, 14, 28]) AS days_after,
           last(released ORDER BY ingest_date) AS premiere, max(ingest_date) AS last_day
    FROM clean
    GROUP BY content_type, id
)
SELECT content_type, id, days_after, premiere AS release_date, ingest_date AS as_of_date,
       vote_average, vote_count, popularity
FROM targets JOIN clean USING (content_type, id)
WHERE premiere + days_after BETWEEN ingest_date AND last_day
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY content_type, id, days_after)
