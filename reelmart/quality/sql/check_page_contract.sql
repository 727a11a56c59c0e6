WITH bad AS (
    SELECT object_key, count(*) AS n
    FROM decoded
    WHERE origin = 'stored' AND (
        title IS NULL OR film AND ((e ->> 'vote_average') IS NULL OR (e ->> 'popularity') IS NULL)
    )
    GROUP BY object_key
)
SELECT content_type, feed, ingest_date, count(*) AS n_pages,
       count(*) FILTER (NOT is_object) AS n_corrupt,
       count(*) FILTER (is_object AND n_results = 0) AS n_without_results,
       sum(n_results)::BIGINT AS n_records,
       coalesce(sum(n), 0)::BIGINT AS n_bad_records,
       n_corrupt = 0 AND n_without_results = 0 AND n_bad_records = 0 AS passed
FROM stored_pages LEFT JOIN bad USING (object_key)
GROUP BY content_type, feed, ingest_date
