SELECT content_type, id, ingest_date, if(vote_average >= 7, 'entered', 'left') AS direction,
       lag(ingest_date) OVER days AS previous_date, lag(vote_average) OVER days AS previous_rating,
       vote_average
FROM clean
WHERE vote_average IS NOT NULL
WINDOW days AS (PARTITION BY content_type, id ORDER BY ingest_date)
QUALIFY (previous_rating >= 7) <> (vote_average >= 7)
