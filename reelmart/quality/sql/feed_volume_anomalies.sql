WITH days AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE
               AS ingest_date
    FROM records
),
volumes AS (
    SELECT content_type, feed, ingest_date, count(DISTINCT record_id) AS n_records
    FROM (SELECT * FROM (SELECT DISTINCT content_type, feed FROM records), days)
    LEFT JOIN records USING (content_type, feed, ingest_date)
    GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN (median(n_records) OVER week)::BIGINT END
                  AS baseline
    FROM volumes
    WINDOW week AS (
        PARTITION BY content_type, feed ORDER BY ingest_date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE WHEN n_records = 0 THEN 'missing' WHEN baseline IS NULL THEN 'unknown'
               WHEN 2 * n_records < baseline THEN 'low'
               WHEN 2 * n_records > 3 * baseline THEN 'high' ELSE 'normal' END AS status
FROM judged
