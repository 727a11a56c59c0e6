SELECT content_type, original_language, (year(release_date) // 10 * 10)::INTEGER AS decade,
       (row_number() OVER (
           PARTITION BY content_type, original_language, decade
           ORDER BY vote_average DESC, popularity DESC NULLS FIRST, id
       ))::INTEGER AS place,
       id AS content_id, title, vote_average
FROM titles
WHERE title IS NOT NULL AND vote_count >= 10 AND vote_average >= 7
QUALIFY place <= 10
