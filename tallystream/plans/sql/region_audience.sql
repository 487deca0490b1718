WITH u AS (SELECT user_id, profile.region AS region FROM user_profiles
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1),
v AS (SELECT user_id, count(DISTINCT ("partition", "offset")) AS views FROM page_views GROUP BY user_id)
SELECT region, count(*) AS users, count(views) AS active_users, CAST(coalesce(sum(views), 0) AS BIGINT) AS views
FROM u LEFT JOIN v USING (user_id) WHERE region IS NOT NULL GROUP BY region
