WITH last AS (SELECT * FROM (SELECT DISTINCT * FROM shop_products)
              QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1)
SELECT product_id, product.name AS name, ts AS updated_at FROM last WHERE product IS NOT NULL
