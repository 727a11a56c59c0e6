SELECT content_type, id AS content_id, vote_average, vote_count,
       quantile_disc(vote_count, 0.5) OVER of_type AS prior_votes,
       (vote_count * vote_average::DOUBLE + prior_votes * avg(vote_average) OVER of_type)
       / (vote_count::BIGINT + prior_votes) AS weighted_rating
FROM titles
WHERE title IS NOT NULL AND vote_count >= 10 AND vote_average BETWEEN 0 AND 10
WINDOW of_type AS (PARTITION BY content_type)
