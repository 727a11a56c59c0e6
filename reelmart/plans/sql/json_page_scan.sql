SELECT object_key, is_object, len(results)::INTEGER AS n_results
FROM stored_pages
WHERE ingest_date = DATE '2026-05-06'
