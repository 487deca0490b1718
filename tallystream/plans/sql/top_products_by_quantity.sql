WITH c AS (SELECT customer_id FROM (SELECT DISTINCT * FROM shop_customers)
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1 AND customer IS NOT NULL),
p AS (SELECT product_id, product.name AS name FROM (SELECT DISTINCT * FROM shop_products)
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1 AND product IS NOT NULL),
q AS (SELECT product_id, p.name, CAST(sum(quantity) AS BIGINT) AS quantity
      FROM (SELECT DISTINCT * FROM shop_orders) JOIN c USING (customer_id) JOIN p USING (product_id) GROUP BY ALL HAVING count(quantity) > 0)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product_id) AS INT) AS rank, product_id, name, quantity FROM q ORDER BY rank LIMIT 5
