SELECT record_id, id, title, original_title, overview, release_date, vote_average, vote_count,
       popularity, original_language
FROM delivered
WHERE content_type = 'series'
