-- shared: chartable plays with the song record current at the time of each play
pl AS (SELECT DISTINCT * FROM plays WHERE duration >= 30000),
s AS (SELECT DISTINCT id, ts, "partition" AS sp, "offset" AS so, song FROM songs),
ranked AS (
  SELECT pl."partition", pl."offset", pl.song_id, pl.ts, s.song,
         row_number() OVER (PARTITION BY pl."partition", pl."offset" ORDER BY s.ts DESC, s.sp DESC, s.so DESC) AS rn
  FROM pl LEFT JOIN s ON pl.song_id = s.id AND s.ts <= pl.ts),
pws AS (SELECT "partition", "offset", song_id, ts, song FROM ranked WHERE rn = 1),
counts AS (SELECT song.id AS song_id, song.album AS album, song.artist AS artist, song.name AS name, song.genre AS genre,
                  count(*) AS plays, max(ts) AS last_play
           FROM pws WHERE song IS NOT NULL GROUP BY ALL)
