WITH {plays},
d AS (SELECT song_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS plays FROM pws WHERE song IS NOT NULL GROUP BY ALL),
g AS (SELECT d.song_id, d.day, d.plays, d.plays - coalesce(p.plays, 0) AS growth
      FROM d LEFT JOIN d AS p ON p.song_id = d.song_id AND p.day = d.day - 1),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY growth DESC, song_id) AS rank FROM g)
SELECT day, CAST(rank AS INTEGER) AS rank, song_id, plays, growth FROM r WHERE rank <= 5
