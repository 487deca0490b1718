WITH v AS (SELECT DISTINCT * FROM page_views),
p AS (SELECT DISTINCT user_id, ts, "partition" AS pp, "offset" AS po, profile.region AS region FROM user_profiles),
ranked AS (
  SELECT v.ts, p.region, row_number() OVER (PARTITION BY v."partition", v."offset" ORDER BY p.ts DESC, p.pp DESC, p.po DESC) AS rn
  FROM v LEFT JOIN p ON v.user_id = p.user_id AND p.ts <= v.ts),
r AS (SELECT ts, region FROM ranked WHERE rn = 1 AND region IS NOT NULL),
w AS (SELECT region, time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') - INTERVAL (k) MINUTE AS window_start
      FROM r, range(0, 2) AS g(k))
SELECT region, window_start, window_start + INTERVAL 2 MINUTE AS window_end, count(*) AS views FROM w GROUP BY ALL
