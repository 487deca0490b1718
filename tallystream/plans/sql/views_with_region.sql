WITH v AS (SELECT DISTINCT * FROM page_views),
p AS (SELECT DISTINCT user_id, ts, "partition" AS pp, "offset" AS po, profile.region AS region FROM user_profiles),
ranked AS (
  SELECT v."partition", v."offset", v.user_id, v.page, v.ts, p.region,
         row_number() OVER (PARTITION BY v."partition", v."offset" ORDER BY p.ts DESC, p.pp DESC, p.po DESC) AS rn
  FROM v LEFT JOIN p ON v.user_id = p.user_id AND p.ts <= v.ts)
SELECT "partition", "offset", user_id, page, ts, region FROM ranked WHERE rn = 1
