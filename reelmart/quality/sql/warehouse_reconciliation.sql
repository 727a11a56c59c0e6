WITH due AS (SELECT * FROM clean WHERE ingest_date = DATE '2026-05-06')
SELECT content_type, id, count(c.id) AS n_stored,
       CASE WHEN count(c.id) = 0 THEN 'missing'
            WHEN count(d.id) = 0 THEN 'extra'
            WHEN count(c.id) > 1 THEN 'repeated'
            WHEN bool_or(
                left(d.title, 2000) IS DISTINCT FROM left(c.title, 2000)
                OR d.vote_average IS DISTINCT FROM c.vote_average
                OR d.vote_count IS DISTINCT FROM c.vote_count
                OR left(d.original_language, 2000) IS DISTINCT FROM left(c.original_language, 2000)
            ) THEN 'different'
            ELSE 'equal' END AS status
FROM due d FULL JOIN catalogue c USING (content_type, id)
WHERE id IS NOT NULL
GROUP BY ALL
