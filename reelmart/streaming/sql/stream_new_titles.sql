SELECT content_type, id, first(title ORDER BY landed_at, record_id) AS title,
       first(feed ORDER BY landed_at, record_id) AS feed,
       min(landed_at) AS first_seen_at, max(landed_at) AS last_seen_at
FROM records ANTI JOIN catalogue USING (content_type, id)
WHERE usable
GROUP BY ALL
