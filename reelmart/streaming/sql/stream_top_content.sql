SELECT content_type,
       row_number() OVER (
           PARTITION BY content_type ORDER BY vote_average DESC, popularity DESC NULLS FIRST, id
       ) AS rank_by_type,
       id AS content_id, title, vote_average, popularity, ingest_date
FROM live
WHERE vote_average >= 7
QUALIFY rank_by_type <= 100
