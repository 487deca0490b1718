WITH last AS (SELECT * FROM (SELECT DISTINCT * FROM songs)
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1)
SELECT id, song.album AS album, song.artist AS artist, song.name AS name, song.genre AS genre, ts AS updated_at
FROM last WHERE song IS NOT NULL
