SELECT coalesce(f.feed_key, 'total') AS feed_key, count(page) AS n_pages,
       coalesce(sum(n_results), 0)::BIGINT AS n_results
FROM feeds f LEFT JOIN stored_pages USING (content_type, feed)
GROUP BY ROLLUP (f.feed_key)
