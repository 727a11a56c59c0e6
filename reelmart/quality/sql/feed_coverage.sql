WITH announced AS (
    SELECT *,
           try_cast(trunc(try_cast(
               try_cast(body AS JSON) ->> 'total_pages' AS DECIMAL(38, 12)
           )) AS BIGINT) AS total_pages,
           try_cast(trunc(try_cast(
               try_cast(body AS JSON) ->> 'total_results' AS DECIMAL(38, 12)
           )) AS BIGINT) AS total_results
    FROM stored_pages
)
SELECT content_type, feed, ingest_date, count(*) FILTER (is_object) AS n_readable_pages,
       max(total_pages) AS announced_pages, max(total_results) AS announced_results,
       max(total_results) - min(total_results) AS drift,
       n_readable_pages / nullif(announced_pages, 0) AS coverage
FROM announced
GROUP BY content_type, feed, ingest_date
