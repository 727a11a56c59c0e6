SELECT * FROM ranked
WHERE vote_average >= 7
ORDER BY vote_average DESC, popularity DESC NULLS FIRST, content_type, rank_by_type
