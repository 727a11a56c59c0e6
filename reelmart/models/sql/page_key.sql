SELECT response_id, endpoint || '?language=fr-FR&page=' || page AS request,
       prefix || '/' || run_date || '/page_' || page || '.json' AS object_key
FROM feed_responses JOIN feeds USING (endpoint)
WHERE locale = 'fr-FR'
