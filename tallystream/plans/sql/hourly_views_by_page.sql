SELECT page, date_trunc('hour', ts) AS window_start, count(*) AS views, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM page_views) GROUP BY ALL
