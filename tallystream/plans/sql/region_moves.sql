WITH p AS (SELECT DISTINCT * FROM user_profiles),
o AS (SELECT user_id, "partition", "offset", ts, profile.region AS region,
             lag(profile.region) OVER w AS prev, row_number() OVER w AS rn
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, "partition", "offset"))
SELECT user_id, "partition", "offset", prev AS from_region, region AS to_region, ts AS moved_at
FROM o WHERE (rn = 1 AND region IS NOT NULL) OR (rn > 1 AND region IS DISTINCT FROM prev)
