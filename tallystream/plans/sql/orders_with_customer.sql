WITH c AS (SELECT customer_id, customer FROM (SELECT DISTINCT * FROM shop_customers)
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1 AND customer IS NOT NULL)
SELECT o."partition", o."offset",
       {'order_id': o.order_id, 'customer_id': o.customer_id, 'product_id': o.product_id, 'quantity': o.quantity} AS "order", c.customer
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN c USING (customer_id)
