SELECT content_type, ingest_date AS ingested_at, id, left(title, 2000) AS title,
       left(original_title, 2000) AS original_title, left(overview, 2000) AS overview,
       released AS release_date, vote_average, vote_count, popularity, adult::INTEGER AS adult,
       left(original_language, 2000) AS original_language
FROM clean
