WITH moves AS (
    SELECT content_type, id, ingest_date, lag(ingest_date) OVER days AS previous_date,
           lag(vote_count) OVER days AS previous_votes, vote_count,
           lag(vote_average) OVER days AS previous_rating, vote_average
    FROM clean
    WHERE vote_average IS NOT NULL
    WINDOW days AS (PARTITION BY content_type, id ORDER BY ingest_date)
)
SELECT *, CASE
    WHEN vote_count < previous_votes THEN 'votes_fell'
    WHEN vote_average::DOUBLE - previous_rating::DOUBLE * (previous_votes / vote_count)
         NOT BETWEEN -0.11 AND 10 * (1 - previous_votes / vote_count) + 0.11 THEN 'rating_jumped'
END AS anomaly
FROM moves
WHERE anomaly IS NOT NULL
