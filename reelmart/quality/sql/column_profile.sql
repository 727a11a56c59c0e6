WITH cells AS (
    SELECT 'stg_movies' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouse_movies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_series', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouse_series)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT table_name, column_name, cell, count(*) AS n,
           CASE WHEN column_name IN ('id', 'vote_count', 'adult') THEN cell::DOUBLE
                WHEN column_name IN ('vote_average', 'popularity') THEN cell::FLOAT::DOUBLE
                WHEN column_name IN ('release_date', 'ingested_at')
                    THEN cell::DATE - DATE '1970-01-01'
                ELSE length(cell) END AS size
    FROM cells
    GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS n_blank,
       count(cell) AS n_distinct,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       min(size) AS min_value, max(size) AS max_value
FROM counted
GROUP BY table_name, column_name
