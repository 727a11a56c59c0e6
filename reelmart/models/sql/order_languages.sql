SELECT * FROM language_mix
ORDER BY content_type, nb_contenus DESC, original_language NULLS LAST
