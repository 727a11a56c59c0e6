SELECT 'fct_top_content' AS table_name, count(*) AS nb_lignes FROM staged WHERE vote_average >= 7
UNION ALL
SELECT 'dim_languages', count(*) FROM language_mix
