WITH RECURSIVE names AS (
    SELECT content_type, id,
           min(id) OVER (
               PARTITION BY content_type, release_date, kind, lower(trim(name, ' '))
           ) AS namesake
    FROM catalogue UNPIVOT (name FOR kind IN (title, original_title))
    WHERE id IS NOT NULL AND release_date IS NOT NULL AND trim(name, ' ') <> ''
),
links AS (
    SELECT content_type, id AS one, namesake AS other FROM names
    UNION
    SELECT content_type, namesake, id FROM names
),
-- An id spreads to linked higher ones, so the lowest of a group reaches all of it.
reached(content_type, id, lower_id) AS (
    SELECT content_type, id, id FROM catalogue WHERE id IS NOT NULL
    UNION
    SELECT r.content_type, l.other, r.lower_id
    FROM reached r JOIN links l ON l.content_type = r.content_type AND l.one = r.id
    WHERE r.lower_id < l.other
)
SELECT content_type, id AS content_id, min(lower_id) AS group_id,
       count(*) OVER (PARTITION BY content_type, min(lower_id)) AS group_size
FROM reached
GROUP BY content_type, id
