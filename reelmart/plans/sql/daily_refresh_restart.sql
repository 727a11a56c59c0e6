SELECT original_language, content_type, count(*) AS nb_contenus,
       ((count(*) * 20000 + sum(count(*)) OVER of_type) // (2 * sum(count(*)) OVER of_type)) / 100
           AS pct_du_catalogue
FROM loaded
WHERE origin = 'fetched'
GROUP BY original_language, content_type
WINDOW of_type AS (PARTITION BY content_type)
