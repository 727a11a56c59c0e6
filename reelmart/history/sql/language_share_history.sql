WITH daily AS (
    SELECT content_type, ingest_date, original_language, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY content_type, ingest_date) AS total,
           dense_rank() OVER (PARTITION BY content_type ORDER BY ingest_date) AS day_no
    FROM clean
    GROUP BY content_type, ingest_date, original_language
)
SELECT d.content_type, d.ingest_date, d.original_language, d.n AS nb_contenus,
       ((d.n * 20000 + d.total) // (2 * d.total)) / 100 AS pct_du_catalogue,
       CASE WHEN d.day_no > 1 THEN d.n - coalesce(p.n, 0) END AS count_change
FROM daily d
LEFT JOIN daily p ON p.content_type = d.content_type AND p.day_no = d.day_no - 1
                 AND p.original_language IS NOT DISTINCT FROM d.original_language
