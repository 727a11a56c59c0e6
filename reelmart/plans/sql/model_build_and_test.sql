SELECT node, 'view' AS kind, count(content_id) AS n_rows, 'built' AS status
FROM (VALUES ('stg_movies', 'movie'), ('stg_series', 'series')) v(node, content_type)
LEFT JOIN staged USING (content_type)
GROUP BY node
UNION ALL
SELECT 'fct_top_content', 'table', count(*), 'built' FROM staged WHERE vote_average >= 7
UNION ALL
SELECT 'dim_languages', 'table', count(*), 'built' FROM language_mix
UNION ALL
SELECT concat_ws('_', rule, table_name, column_name), 'test', failures,
       if(failures = 0, 'pass', 'fail')
FROM rule_results
