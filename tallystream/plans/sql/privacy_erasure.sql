WITH p AS (SELECT DISTINCT 'user' AS kind, user_id AS id, profile IS NULL AS gone, ts, "partition", "offset" FROM user_profiles
           UNION ALL
           SELECT DISTINCT 'customer', customer_id, customer IS NULL, ts, "partition", "offset" FROM shop_customers),
a AS (SELECT 'user' AS kind, user_id AS id, count(DISTINCT ("partition", "offset")) AS n FROM page_views GROUP BY user_id
      UNION ALL
      SELECT 'customer', customer_id, count(DISTINCT ("partition", "offset")) FROM shop_orders GROUP BY customer_id),
d AS (SELECT kind, id, last(gone ORDER BY ts, "partition", "offset") AS gone, max(ts) AS deleted_at, count(*) AS profile_records
      FROM p GROUP BY kind, id)
SELECT kind, id, deleted_at, profile_records, coalesce(n, 0) AS activity_records FROM d LEFT JOIN a USING (kind, id) WHERE gone
