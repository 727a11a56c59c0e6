WITH counted AS (
    SELECT content_type, original_language, count(*) AS nb_contenus,
           count(*) FILTER (vote_average >= 7) AS n_ranked,
           first(content_id ORDER BY vote_average DESC, popularity DESC NULLS FIRST, content_id)
               FILTER (vote_average >= 7) AS best_content_id
    FROM staged
    GROUP BY ALL
)
SELECT content_type, original_language, nb_contenus, n_ranked,
       (n_ranked / nullif(sum(n_ranked) OVER of_type, 0))
       / (nb_contenus / sum(nb_contenus) OVER of_type) AS lift,
       best_content_id
FROM counted
WINDOW of_type AS (PARTITION BY content_type)
