-- Steps that several statements share. Each statement is appended to this list.
WITH
catalogue AS (
    SELECT 'stg_movies' AS table_name, * REPLACE ('movie' AS content_type) FROM warehouse_movies
    UNION ALL BY NAME
    SELECT 'stg_series' AS table_name, * REPLACE ('series' AS content_type) FROM warehouse_series
),
staged AS (
    SELECT id AS content_id, title, content_type, vote_average, vote_count, popularity,
           release_date, original_language, ingested_at
    FROM catalogue
    WHERE id IS NOT NULL AND title IS NOT NULL AND vote_count >= 10
),
titles AS (
    SELECT * FROM catalogue
    WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY content_type, id) = 1
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY content_type
        ORDER BY vote_average DESC NULLS LAST, popularity DESC NULLS FIRST, content_id, title,
                 vote_count, release_date NULLS LAST, original_language NULLS LAST,
                 ingested_at NULLS LAST
    ) AS rank_by_type
    FROM staged
),
language_counts AS (
    SELECT original_language, content_type, count(*) AS nb_contenus,
           (sum(count(*)) OVER (PARTITION BY content_type))::BIGINT AS type_total
    FROM staged
    GROUP BY original_language, content_type
),
language_mix AS (
    SELECT original_language, content_type, nb_contenus,
           ((nb_contenus * 20000 + type_total) // (2 * type_total)) / 100 AS pct_du_catalogue
    FROM language_counts
),
rule_results AS (
    SELECT t.table_name, r.column_name, r.rule,
           CASE WHEN r.rule = 'unique' THEN (
               SELECT count(*) FROM (
                   SELECT id FROM catalogue c
                   WHERE c.table_name = t.table_name AND id IS NOT NULL
                   GROUP BY id HAVING count(*) > 1
               )
           ) ELSE (
               SELECT count(*) FROM catalogue c
               WHERE c.table_name = t.table_name
                 AND if(r.column_name = 'id', c.id IS NULL, c.title IS NULL)
           ) END AS failures
    FROM (VALUES ('stg_movies'), ('stg_series')) t(table_name),
         (VALUES ('id', 'not_null'), ('id', 'unique'), ('title', 'not_null')) r(column_name, rule)
),
delivered AS (
    SELECT 'movie' AS content_type, * FROM movie_records
    UNION ALL BY NAME
    SELECT 'series' AS content_type,
           * RENAME (name AS title, original_name AS original_title, first_air_date AS release_date)
    FROM series_records
),
records AS (
    SELECT *,
           CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') AND release_date >= '0001'
                THEN try_cast(release_date AS DATE) END AS released,
           coalesce(id IS NOT NULL AND title IS NOT NULL AND vote_count >= 10, false) AS usable,
           timezone('UTC', landed_at)::DATE AS landed_on
    FROM delivered
),
distinct_records AS (SELECT DISTINCT * FROM records),
first_copies AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY content_type, ingest_date, id ORDER BY feed, page, pos, record_id
    ) = 1
),
clean AS (SELECT * FROM first_copies WHERE usable),
live AS (
    SELECT * FROM first_copies
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY content_type, id) AND usable
),
responses AS (
    SELECT DISTINCT *,
           coalesce(http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', false)
               AS usable
    FROM feed_responses
),
fetched AS (
    SELECT feed_key, content_type, feed, endpoint, run_date, page,
           prefix || '/' || run_date || '/page_' || page || '.json' AS object_key,
           count(*) AS n_attempts,
           count(*) FILTER (usable) AS n_usable,
           last(response_id ORDER BY fetched_at, response_id) FILTER (usable) AS response_id,
           last(body ORDER BY fetched_at, response_id) FILTER (usable) AS body
    FROM responses JOIN feeds USING (endpoint)
    WHERE locale = 'fr-FR'
    GROUP BY ALL
),
stored AS (
    SELECT object_key, written_at, body,
           if(split_part(object_key, '/', 2) = 'movies', 'movie', 'series') AS content_type,
           split_part(object_key, '/', 3) AS feed,
           try_cast(split_part(object_key, '/', 4) AS DATE) AS ingest_date,
           try_cast(regexp_extract(object_key, 'page_(\d+)', 1) AS INTEGER) AS page
    FROM bronze_pages
    WHERE ingest_date >= DATE '0001-01-01' AND regexp_full_match(
        object_key,
        'raw/(movies|series)/(popular|top_rated)/\d{4}-\d{2}-\d{2}/page_[1-9]\d{0,8}\.json'
    )
),
-- Pages from the store and pages just fetched are read the same way.
any_pages AS (
    SELECT *,
           coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(try_cast(body AS JSON), '$.results') = 'ARRAY'
                THEN json_extract(try_cast(body AS JSON), '$.results[*]') END AS results,
           coalesce(len(results), 0)::INTEGER AS n_results
    FROM (
        SELECT 'stored' AS origin, * FROM stored
        UNION ALL BY NAME
        SELECT 'fetched' AS origin, *, run_date AS ingest_date FROM fetched
    )
),
stored_pages AS (SELECT * FROM any_pages WHERE origin = 'stored'),
fetched_pages AS (SELECT * FROM any_pages WHERE origin = 'fetched'),
elements AS (
    SELECT origin, object_key, written_at, content_type, feed, ingest_date, page,
           (generate_subscripts(results, 1) - 1)::INTEGER AS pos, unnest(results) AS e,
           content_type = 'movie' AS film
    FROM any_pages
),
decoded AS (
    SELECT *,
           try_cast(trunc(try_cast(e ->> 'id' AS DECIMAL(38, 12))) AS BIGINT) AS id,
           e ->> if(film, 'title', 'name') AS title,
           e ->> if(film, 'original_title', 'original_name') AS original_title,
           e ->> 'overview' AS overview,
           e ->> if(film, 'release_date', 'first_air_date') AS date_text,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text >= '0001'
                THEN try_cast(date_text AS DATE) END AS release_date,
           try_cast(e ->> 'vote_average' AS FLOAT) AS any_rating,
           CASE WHEN isfinite(any_rating) THEN any_rating END AS vote_average,
           try_cast(trunc(try_cast(e ->> 'vote_count' AS DECIMAL(38, 12))) AS INTEGER)
               AS vote_count,
           try_cast(e ->> 'popularity' AS FLOAT) AS any_popularity,
           CASE WHEN isfinite(any_popularity) THEN any_popularity END AS popularity,
           CASE WHEN film AND (e ->> 'adult') IN ('true', '1', '1.0') THEN 1
                WHEN film AND (e ->> 'adult') IN ('false', '0', '0.0') THEN 0 END AS adult,
           e ->> 'original_language' AS original_language
    FROM elements
),
loaded AS (
    SELECT origin, object_key, written_at, pos, id, left(title, 2000) AS title,
           left(original_title, 2000) AS original_title, left(overview, 2000) AS overview,
           release_date, vote_average, vote_count, popularity, adult,
           left(original_language, 2000) AS original_language, content_type,
           ingest_date AS ingested_at
    FROM decoded
    WHERE ingest_date = DATE '2026-05-06'
    QUALIFY row_number() OVER (PARTITION BY origin, content_type, id ORDER BY feed, page, pos) = 1
        AND id IS NOT NULL AND title IS NOT NULL AND vote_count >= 10
)
