SELECT order_id, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT (customer_id, product_id, quantity)) = 1 AS agree
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id HAVING count(*) >= 2
