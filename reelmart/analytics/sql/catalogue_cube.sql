SELECT grouping(content_type, original_language, decade)::INTEGER AS level,
       content_type, original_language, decade, count(*) AS n_titles,
       count(*) FILTER (vote_average >= 7) AS n_well_rated, sum(vote_count)::BIGINT AS total_votes,
       avg(vote_average) AS mean_rating, median(vote_average::DOUBLE) AS median_rating
FROM (SELECT *, (year(release_date) // 10 * 10)::INTEGER AS decade FROM staged)
GROUP BY CUBE (content_type, original_language, decade)
HAVING count(*) > 0
