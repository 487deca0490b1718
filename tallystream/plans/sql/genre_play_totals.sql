WITH {plays}
SELECT lower(genre) AS genre, CAST(sum(plays) AS BIGINT) AS plays, count(DISTINCT song_id) AS songs
FROM counts WHERE genre IS NOT NULL GROUP BY 1
