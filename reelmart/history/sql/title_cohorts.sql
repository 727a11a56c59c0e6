WITH entered AS (
    SELECT content_type, feed, id, date_trunc('week', min(ingest_date))::DATE AS cohort_week
    FROM records WHERE id IS NOT NULL GROUP BY ALL
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY content_type, feed, cohort_week) AS cohort_size
    FROM entered
)
SELECT content_type, feed, cohort_week, ((ingest_date - cohort_week) // 7)::INTEGER AS weeks_later,
       cohort_size, count(DISTINCT id) AS n_listed, n_listed / cohort_size AS retention
FROM sized JOIN records USING (content_type, feed, id)
GROUP BY content_type, feed, cohort_week, weeks_later, cohort_size
