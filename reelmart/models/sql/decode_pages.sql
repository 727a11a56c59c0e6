SELECT content_type, feed, ingest_date, page, pos, id, title, original_title, overview,
       release_date, vote_average, vote_count, popularity, adult, original_language
FROM decoded
WHERE origin = 'stored'
