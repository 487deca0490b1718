WITH {plays},
g AS (SELECT lower(genre) AS genre, song_id, arg_max_null(plays, (last_play, plays)) AS plays
      FROM counts WHERE genre IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY plays ASC, song_id) AS rank FROM g)
SELECT genre, CAST(rank AS INTEGER) AS rank, song_id, plays FROM r WHERE rank <= 5
