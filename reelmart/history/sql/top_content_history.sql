WITH daily AS (
    SELECT content_type, ingest_date, id, vote_average,
           dense_rank() OVER (PARTITION BY content_type ORDER BY ingest_date) AS day_no,
           row_number() OVER (
               PARTITION BY content_type, ingest_date
               ORDER BY vote_average DESC, popularity DESC NULLS FIRST, id
           ) AS place
    FROM clean
    WHERE vote_average >= 7
)
SELECT d.content_type, d.ingest_date, d.id AS content_id, d.vote_average, d.place AS rank_by_type,
       p.place AS previous_rank, p.place - d.place AS places_gained,
       min(d.place) OVER (PARTITION BY d.content_type, d.id ORDER BY d.ingest_date) AS best_rank
FROM daily d
LEFT JOIN daily p ON p.content_type = d.content_type AND p.id = d.id AND p.day_no = d.day_no - 1
