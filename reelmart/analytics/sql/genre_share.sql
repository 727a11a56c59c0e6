WITH tagged AS (
    SELECT l.content_type, l.vote_average,
           count(*) OVER (PARTITION BY l.content_type) AS type_total,
           list_distinct([
               try_cast(trunc(try_cast(genre AS DECIMAL(38, 12))) AS BIGINT)
               FOR genre IN (e ->> '$.genre_ids[*]')
           ]) AS genres
    FROM loaded l JOIN elements USING (origin, object_key, pos)
    WHERE origin = 'stored'
)
SELECT content_type, genre_id, name AS genre, count(*) AS n_titles,
       count(*) FILTER (vote_average >= 7) AS n_well_rated, avg(vote_average) AS mean_rating,
       ((count(*) * 20000 + type_total) // (2 * type_total)) / 100 AS pct_du_catalogue
FROM (SELECT *, unnest(if(len(genres) > 0, genres, [NULL])) AS genre_id FROM tagged)
LEFT JOIN genres USING (genre_id)
GROUP BY content_type, genre_id, name, type_total
