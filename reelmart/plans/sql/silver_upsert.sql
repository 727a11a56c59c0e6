WITH newest AS (
    SELECT * FROM clean QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY content_type, id)
),
applied AS (
    SELECT * FROM newest n
    WHERE NOT EXISTS (
        SELECT 1 FROM catalogue c
        WHERE c.content_type = n.content_type AND c.id = n.id AND c.ingested_at >= n.ingest_date
    )
)
SELECT content_type, id, left(title, 2000) AS title, vote_average, vote_count, popularity,
       ingest_date AS ingested_at,
       if(EXISTS (SELECT 1 FROM catalogue c WHERE c.content_type = a.content_type AND c.id = a.id),
          'updated', 'inserted') AS action
FROM applied a
UNION ALL
SELECT content_type, id, title, vote_average, vote_count, popularity, ingested_at, 'kept'
FROM catalogue ANTI JOIN applied USING (content_type, id)
