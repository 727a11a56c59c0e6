WITH marked AS (
    SELECT *, (title, released, original_language)
              IS DISTINCT FROM lag((title, released, original_language)) OVER days AS starts,
           row_number() OVER days AS day_no,
           count(*) OVER (PARTITION BY content_type, id) AS all_days
    FROM clean
    WINDOW days AS (PARTITION BY content_type, id ORDER BY ingest_date)
)
SELECT content_type, id, (row_number() OVER days)::INTEGER AS version, title,
       released AS release_date, original_language, ingest_date AS valid_from,
       lead(ingest_date) OVER days AS valid_to,
       coalesce(lead(day_no) OVER days, all_days + 1) - day_no AS n_days
FROM marked
WHERE starts
WINDOW days AS (PARTITION BY content_type, id ORDER BY ingest_date)
