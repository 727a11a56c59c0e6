SELECT content_type, record_id, feed, ingest_date, id, landed_at,
       greatest(landed_on - ingest_date, 0)::INTEGER AS days_late
FROM distinct_records
