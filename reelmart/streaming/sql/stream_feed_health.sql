SELECT content_type, feed,
       to_timestamp((epoch_us(landed_at) // 900000000 - quarters_back) * 900) AS window_start,
       count(*) AS n_rows, count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (landed_on > ingest_date) AS n_late, 5 * n_unusable > n_rows AS alert
FROM records, range(4) r(quarters_back)
GROUP BY content_type, feed, window_start
