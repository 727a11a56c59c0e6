WITH loads AS (
    SELECT t.table_name, count(c.table_name) AS n_rows,
           count(*) FILTER (ingested_at < DATE '2026-05-05') AS n_stale,
           count(c.table_name) FILTER (ingested_at IS NULL OR ingested_at > DATE '2026-05-06')
               AS n_misdated,
           max(ingested_at) FILTER (ingested_at <= DATE '2026-05-06') AS last_load
    FROM (VALUES ('stg_movies'), ('stg_series')) t(table_name)
    LEFT JOIN catalogue c ON c.table_name = t.table_name
    GROUP BY ALL
)
SELECT *, CASE WHEN last_load IS NULL OR last_load < DATE '2026-05-05' THEN 'stale'
               WHEN n_stale + n_misdated > 0 THEN 'mixed'
               ELSE 'fresh' END AS status
FROM loads
