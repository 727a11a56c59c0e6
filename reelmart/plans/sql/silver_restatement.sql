WITH punctual AS (
    SELECT DISTINCT ON (content_type, ingest_date, id) *
    FROM records
    WHERE landed_at::DATE <= ingest_date
    ORDER BY feed, page, pos, record_id
), published AS (
    SELECT * FROM punctual WHERE id IS NOT NULL AND title IS NOT NULL AND vote_count >= 10
)
SELECT content_type, ingest_date, id,
       CASE WHEN published.record_id IS NULL THEN 'added'
            WHEN clean.record_id IS NULL THEN 'removed' ELSE 'replaced' END AS change,
       published.record_id AS old_record_id, clean.record_id AS new_record_id,
       published.vote_average AS old_rating, clean.vote_average AS new_rating
FROM published FULL JOIN clean USING (content_type, ingest_date, id)
WHERE published.record_id IS DISTINCT FROM clean.record_id
