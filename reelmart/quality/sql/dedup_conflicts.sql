SELECT content_type, ingest_date, id, count(*) AS n_copies,
       count(DISTINCT (title, vote_average, vote_count, popularity)) AS n_variants,
       min(vote_count) AS min_votes, max(vote_count) AS max_votes,
       first(record_id ORDER BY feed, page, pos, record_id) AS kept_record_id,
       bool_or(usable) AND NOT first(usable ORDER BY feed, page, pos, record_id) AS lost
FROM distinct_records
WHERE id IS NOT NULL
GROUP BY content_type, ingest_date, id
HAVING n_variants > 1
