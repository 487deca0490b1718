WITH s AS (SELECT DISTINCT * FROM songs),
v AS (SELECT id, "partition", "offset", song, ts AS valid_from, row_number() OVER w AS version, lead(ts) OVER w AS valid_to,
             row_number() OVER (PARTITION BY id, song ORDER BY ts, "partition", "offset") = 1 AND song IS NOT NULL AS starts_count
      FROM s WINDOW w AS (PARTITION BY id ORDER BY ts, "partition", "offset")),
p AS (SELECT DISTINCT "partition", "offset", song_id, ts FROM plays WHERE duration >= 30000),
n AS (SELECT id, version, count(*) AS plays FROM v JOIN p ON song_id = id AND p.ts >= valid_from AND (valid_to IS NULL OR p.ts < valid_to)
      WHERE song IS NOT NULL GROUP BY ALL)
SELECT id, CAST(version AS INT) AS version, song, valid_from, valid_to, coalesce(plays, 0) AS plays, starts_count FROM v LEFT JOIN n USING (id, version)
