SELECT object_key, response_id, n_usable AS n_writes, n_results
FROM fetched_pages
WHERE body IS NOT NULL
