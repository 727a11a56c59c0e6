SELECT * EXCLUDE (type_total) FROM language_counts
