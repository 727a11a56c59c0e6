WITH objects AS (
    SELECT *, json_keys(e) AS sent, json_type(e, '$.*') AS kinds,
           ['id', 'overview', 'vote_average', 'vote_count', 'popularity', 'original_language']
           || if(film, ['title', 'original_title', 'release_date', 'adult'],
                       ['name', 'original_name', 'first_air_date']) AS due
    FROM elements
    WHERE origin = 'stored' AND json_type(e) = 'OBJECT'
),
fields AS (SELECT *, unnest(list_distinct(sent || due)) AS field FROM objects),
kinds AS (SELECT *, kinds[list_position(sent, field)] AS kind FROM fields)
SELECT content_type, feed, ingest_date, field,
       CASE WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_records, list_contains(due, field) AS declared
FROM kinds
GROUP BY ALL
