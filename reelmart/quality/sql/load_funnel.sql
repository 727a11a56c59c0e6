SELECT *
FROM (
    SELECT content_type, ingest_date, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
           count(DISTINCT id) AS n_ids
    FROM records GROUP BY ALL
) JOIN (
    SELECT content_type, ingest_date, count(id) FILTER (title IS NOT NULL) AS n_titled,
           count(*) FILTER (usable) AS n_silver,
           count(*) FILTER (usable AND vote_average >= 7) AS n_ranked
    FROM first_copies GROUP BY ALL
) USING (content_type, ingest_date)
