SELECT content_type, id, left(title, 2000) AS title, released AS release_date, vote_average,
       vote_count, popularity, left(original_language, 2000) AS original_language,
       ingest_date AS ingested_at
FROM live
