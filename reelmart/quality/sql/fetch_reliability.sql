WITH per_page AS (
    SELECT endpoint, locale, run_date, page, count(*) AS n,
           count(*) FILTER (NOT usable) AS failed,
           bool_or(usable) AND NOT first(usable ORDER BY fetched_at, response_id) AS recovered,
           epoch_us(min(fetched_at) FILTER (usable)) - epoch_us(min(fetched_at)) AS waited
    FROM responses
    GROUP BY ALL
)
SELECT endpoint, locale, run_date, sum(n)::BIGINT AS n_requests, sum(failed)::BIGINT AS n_failed,
       count(*) AS n_pages, count(*) FILTER (recovered) AS n_recovered,
       count(*) FILTER (failed = n) AS n_lost,
       avg(waited) FILTER (recovered) / 1e6 AS mean_recovery_seconds
FROM per_page
GROUP BY ALL
