SELECT coalesce(f.feed_key, 'total') AS feed_key, count(body) AS n_pages,
       coalesce(sum(n_results), 0)::BIGINT AS n_results, count(page) - count(body) AS n_failed_pages
FROM feeds f
LEFT JOIN fetched_pages p ON p.feed_key = f.feed_key AND run_date = DATE '2026-05-06'
GROUP BY ROLLUP (f.feed_key)
