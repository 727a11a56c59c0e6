SELECT * EXCLUDE (type_total) FROM language_counts WHERE content_type = 'movie'
