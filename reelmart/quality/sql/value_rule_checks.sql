SELECT content_type, ingest_date, rule, count(holds) AS n_checked,
       count(*) FILTER (NOT holds) AS failures,
       min(record_id) FILTER (NOT holds) AS first_record_id
FROM (
    SELECT content_type, ingest_date, record_id,
           vote_average BETWEEN 0 AND 10 AS rating_range,
           vote_count >= 0 AS votes_not_negative,
           popularity >= 0 AS popularity_not_negative,
           regexp_matches(title, '[^ ]') AS title_not_blank,
           CASE WHEN release_date IS NOT NULL THEN released IS NOT NULL END AS date_readable,
           regexp_full_match(original_language, '[a-z]{2}') AS language_code
    FROM distinct_records
) UNPIVOT INCLUDE NULLS (
    holds FOR rule IN (COLUMNS(* EXCLUDE (content_type, ingest_date, record_id)))
)
GROUP BY ALL
