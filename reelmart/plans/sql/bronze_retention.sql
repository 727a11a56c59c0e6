SELECT regexp_replace(object_key, '/?[^/]*$', '') AS folder,
       count(*) FILTER (NOT expired) AS n_kept,
       count(*) FILTER (expired) AS n_expired,
       coalesce(sum(strlen(body)) FILTER (NOT expired), 0)::BIGINT AS kept_bytes,
       coalesce(sum(strlen(body)) FILTER (expired), 0)::BIGINT AS expired_bytes
FROM (
    SELECT *, starts_with(object_key, 'raw/')
              AND DATE '2026-05-06' - timezone('UTC', written_at)::DATE >= 90 AS expired
    FROM bronze_pages
)
GROUP BY folder
