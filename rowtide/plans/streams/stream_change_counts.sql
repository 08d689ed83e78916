WITH logs AS (
  SELECT 'customers' AS table_name, * FROM customer_log
  UNION ALL BY NAME SELECT 'products' AS table_name, * FROM product_log
  UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM order_log
)
SELECT table_name, timezone('UTC', date_trunc('hour', timezone('UTC', commit_ts))) AS hour_start, op,
  count(*) AS deliveries, count(DISTINCT [id, lsn]) AS changes
FROM logs
GROUP BY ALL
