SELECT content_type, record_id, release_date AS sent, released AS release_date FROM records
