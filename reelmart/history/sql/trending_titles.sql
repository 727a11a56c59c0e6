SELECT c.content_type, c.id, c.ingest_date, c.popularity, count(w.id)::INTEGER AS n_days,
       avg(w.popularity) AS mean_popularity,
       (c.vote_count - arg_min(w.vote_count, w.ingest_date)) / (c.ingest_date - min(w.ingest_date))
           AS votes_per_day,
       coalesce(n_days >= 3 AND c.popularity > 2 * max(w.popularity)::DOUBLE, false) AS spike
FROM clean c
LEFT JOIN clean w ON w.content_type = c.content_type AND w.id = c.id
                 AND w.ingest_date BETWEEN c.ingest_date - 7 AND c.ingest_date - 1
GROUP BY c.content_type, c.id, c.ingest_date, c.popularity, c.vote_count
