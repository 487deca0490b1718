WITH last AS (SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
              QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1)
SELECT customer_id, customer.name AS name, ts AS updated_at FROM last WHERE customer IS NOT NULL
