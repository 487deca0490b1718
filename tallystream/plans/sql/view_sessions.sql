WITH v AS (SELECT DISTINCT * FROM page_views WHERE user_id IS NOT NULL),
f AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS opens FROM v
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, "partition", "offset")),
s AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY user_id ORDER BY ts, "partition", "offset") AS visit FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS views, count(DISTINCT page) AS pages,
       first(page ORDER BY ts, "partition", "offset") AS entry_page, last(page ORDER BY ts, "partition", "offset") AS exit_page
FROM s GROUP BY user_id, visit
