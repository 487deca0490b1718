WITH c AS (SELECT DISTINCT * FROM shop_customers)
SELECT customer_id, CAST(row_number() OVER w AS INT) AS version, customer.name AS name, customer IS NULL AS deleted,
       ts AS valid_from, lead(ts) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY ts, "partition", "offset")
