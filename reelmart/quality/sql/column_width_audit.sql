WITH texts AS (
    SELECT content_type, id, column_name, text
    FROM distinct_records
    UNPIVOT (text FOR column_name IN (title, original_title, overview, original_language))
),
widths AS (
    SELECT *
    FROM (VALUES ('movie'), ('series')) t(content_type),
         (VALUES ('title', 500), ('original_title', 500), ('overview', 5000),
                 ('original_language', 10)) w(column_name, width)
)
SELECT content_type, column_name, width, count(text) AS n_values,
       max(length(text))::INTEGER AS max_chars, max(strlen(text))::INTEGER AS max_bytes,
       count(*) FILTER (length(text) > 2000) AS n_cut,
       count(*) FILTER (strlen(left(text, 2000)) > width) AS n_too_wide,
       count(DISTINCT id) FILTER (strlen(left(text, 2000)) > width) AS n_ids_too_wide
FROM widths LEFT JOIN texts USING (content_type, column_name)
GROUP BY ALL
