WITH favourites AS (
  SELECT customer_id, product_id FROM db_orders WHERE product_id IS NOT NULL GROUP BY customer_id, product_id
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) = 1
)
SELECT c.id AS customer_id, c.name, count(o.id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
  count(DISTINCT o.product_id) AS distinct_products,
  coalesce(sum(quantity * price::DECIMAL(21, 2)), 0)::DECIMAL(38, 2) AS spend,
  f.product_id AS favourite_product_id
FROM db_customers c
LEFT JOIN db_orders o ON o.customer_id = c.id
LEFT JOIN db_products p ON p.id = o.product_id
LEFT JOIN favourites f ON f.customer_id = c.id
GROUP BY c.id, c.name, f.product_id
