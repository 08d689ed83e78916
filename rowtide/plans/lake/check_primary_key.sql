SELECT id, CASE WHEN id IS NULL THEN 'null_key' ELSE 'duplicate' END AS violation, count(*) AS row_count,
  count(DISTINCT [customer_id, product_id, quantity]) AS variants
FROM lake_orders
GROUP BY id
HAVING id IS NULL OR count(*) > 1
