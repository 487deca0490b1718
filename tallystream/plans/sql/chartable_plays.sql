SELECT "partition", "offset", song_id, duration, ts FROM (SELECT DISTINCT * FROM plays) WHERE duration >= 30000
