WITH {plays},
latest AS (SELECT song_id, arg_max_null(plays, (last_play, plays)) AS plays, arg_max_null(name, (last_play, plays)) AS name
           FROM counts GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, name, plays
FROM latest ORDER BY plays DESC, song_id LIMIT 5
