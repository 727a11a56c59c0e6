SELECT *, nb_contenus / type_total AS share FROM language_counts
