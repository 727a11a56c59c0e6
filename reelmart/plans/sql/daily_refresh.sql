SELECT id AS content_id, title, content_type, vote_average, vote_count, popularity, release_date,
       original_language, ingested_at,
       row_number() OVER (
           PARTITION BY content_type ORDER BY vote_average DESC, popularity DESC NULLS FIRST, id
       ) AS rank_by_type
FROM loaded
WHERE origin = 'fetched' AND vote_average >= 7
