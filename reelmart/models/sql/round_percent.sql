SELECT *, nb_contenus / type_total AS share,
       ((nb_contenus * 20000 + type_total) // (2 * type_total)) / 100 AS pct_du_catalogue
FROM language_counts
