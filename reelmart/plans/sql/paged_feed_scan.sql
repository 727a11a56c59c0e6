SELECT content_type, feed, page, endpoint || '?language=fr-FR&page=' || page AS request,
       n_attempts, body
FROM fetched
WHERE run_date = DATE '2026-05-06'
