WITH last AS (SELECT * FROM (SELECT DISTINCT * FROM user_profiles)
              QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1)
SELECT user_id, profile.region AS region, ts AS updated_at FROM last WHERE profile IS NOT NULL
