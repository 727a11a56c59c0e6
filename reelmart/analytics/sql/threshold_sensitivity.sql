SELECT content_type, min_votes, min_rating,
       count(*) FILTER (vote_count >= min_votes) AS n_staged,
       count(*) FILTER (vote_count >= min_votes AND vote_average >= min_rating) AS n_ranked
FROM catalogue,
     unnest([1, 10, 50, 100, 500, 1000]) AS votes(min_votes),
     unnest([6, 6.5, 7, 7.5, 8]::DOUBLE[]) AS ratings(min_rating)
WHERE id IS NOT NULL AND title IS NOT NULL
GROUP BY ALL
