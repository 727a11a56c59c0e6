SELECT record_id, id, content_type, DATE '2026-05-06' AS ingested_at FROM delivered
