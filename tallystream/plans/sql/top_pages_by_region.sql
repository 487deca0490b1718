WITH v AS (SELECT DISTINCT * FROM page_views),
p AS (SELECT DISTINCT user_id, ts, "partition" AS pp, "offset" AS po, profile.region AS region FROM user_profiles),
ranked AS (
  SELECT v.page, p.region, row_number() OVER (PARTITION BY v."partition", v."offset" ORDER BY p.ts DESC, p.pp DESC, p.po DESC) AS rn
  FROM v LEFT JOIN p ON v.user_id = p.user_id AND p.ts <= v.ts),
c AS (SELECT region, page, count(*) AS views FROM ranked WHERE rn = 1 AND region IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY views DESC, page) AS rank FROM c)
SELECT region, CAST(rank AS INTEGER) AS rank, page, views FROM k WHERE rank <= 5
