WITH crawls AS (
    SELECT *, page <= max_pages AND row_number() OVER (
        PARTITION BY content_type, ingest_date, id, max_pages, page <= max_pages
        ORDER BY feed, page, pos, record_id
    ) = 1 AS wins
    FROM records, unnest([1, 3, 10, 30, 100, 300, 1000, 10000, 100000]) AS limits(max_pages)
    WHERE id IS NOT NULL
)
SELECT content_type, ingest_date, max_pages,
       count(*) FILTER (wins AND usable) AS n_silver,
       count(*) FILTER (wins AND usable AND vote_average >= 7) AS n_ranked
FROM crawls
GROUP BY ALL
