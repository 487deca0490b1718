WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT customer_id FROM (SELECT DISTINCT * FROM shop_customers)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1 AND customer IS NOT NULL),
p AS (SELECT product_id FROM (SELECT DISTINCT * FROM shop_products)
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1 AND product IS NOT NULL)
SELECT o.customer_id, o.product_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity
FROM o JOIN c ON o.customer_id = c.customer_id JOIN p ON o.product_id = p.product_id GROUP BY ALL
