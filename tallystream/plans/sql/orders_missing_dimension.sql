WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT customer_id FROM (SELECT DISTINCT * FROM shop_customers)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1 AND customer IS NOT NULL),
p AS (SELECT product_id FROM (SELECT DISTINCT * FROM shop_products)
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1 AND product IS NOT NULL),
j AS (SELECT o.*, o.customer_id IN (SELECT customer_id FROM c) AS hc, o.product_id IN (SELECT product_id FROM p) AS hp FROM o)
SELECT order_id, "partition", "offset",
       CASE WHEN NOT coalesce(hc, false) AND coalesce(hp, false) THEN 'customer'
            WHEN coalesce(hc, false) AND NOT coalesce(hp, false) THEN 'product' ELSE 'both' END AS reason
FROM j WHERE NOT (coalesce(hc, false) AND coalesce(hp, false))
