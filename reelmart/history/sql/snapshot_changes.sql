WITH steps AS (
    SELECT content_type, ingest_date AS day,
           lag(ingest_date) OVER (PARTITION BY content_type ORDER BY ingest_date) AS previous_date
    FROM (SELECT DISTINCT content_type, ingest_date FROM clean)
    QUALIFY previous_date IS NOT NULL
),
newer AS (SELECT * FROM clean JOIN steps USING (content_type) WHERE ingest_date = day),
older AS (SELECT * FROM clean JOIN steps USING (content_type) WHERE ingest_date = previous_date)
SELECT content_type, day AS ingest_date, id, previous_date,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           if(n.title IS DISTINCT FROM o.title, 'title', NULL),
           if(n.vote_average IS DISTINCT FROM o.vote_average, 'vote_average', NULL),
           if(n.vote_count IS DISTINCT FROM o.vote_count, 'vote_count', NULL),
           if(n.original_language IS DISTINCT FROM o.original_language, 'original_language', NULL)
       ) END AS changed_columns
FROM newer n FULL JOIN older o USING (content_type, day, previous_date, id)
WHERE changed_columns IS DISTINCT FROM ''
