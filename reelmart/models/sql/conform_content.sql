SELECT * FROM staged WHERE content_type = 'movie'
