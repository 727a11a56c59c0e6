SELECT content_type, record_id, id, title, vote_count FROM delivered WHERE vote_count >= 10
