WITH paused AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER in_order) > 300000000 AS starts
    FROM responses
    WINDOW in_order AS (PARTITION BY endpoint ORDER BY fetched_at)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY endpoint ORDER BY fetched_at) AS session
    FROM paused
)
SELECT endpoint, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_errors,
       min(page) AS first_page, max(page) AS last_page
FROM numbered
GROUP BY endpoint, session
