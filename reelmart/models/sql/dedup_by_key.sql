SELECT content_type, ingest_date, id, feed, page, pos, record_id FROM first_copies
