SELECT r.content_type, r.record_id, r.ingest_date, r.feed, r.id,
       CASE WHEN r.id IS NULL THEN 'null_id'
            WHEN r.record_id <> w.record_id THEN 'duplicate'
            WHEN r.title IS NULL THEN 'null_title'
            WHEN r.vote_count IS NULL THEN 'null_votes'
            WHEN r.vote_count < 10 THEN 'few_votes' END AS reason,
       CASE WHEN reason = 'duplicate' THEN w.record_id END AS winner_record_id
FROM distinct_records r LEFT JOIN first_copies w USING (content_type, ingest_date, id)
WHERE reason IS NOT NULL
