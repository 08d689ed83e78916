WITH logs AS (
  SELECT 'customers' AS table_name, * FROM customer_log
  UNION ALL BY NAME SELECT 'products' AS table_name, * FROM product_log
  UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM order_log
), changes AS (
  SELECT * FROM logs QUALIFY row_number() OVER (PARTITION BY table_name, id, lsn ORDER BY seq) = 1
)
SELECT tx_id, count(*) FILTER (table_name = 'customers') AS customer_changes,
  count(*) FILTER (table_name = 'products') AS product_changes,
  count(*) FILTER (table_name = 'orders') AS order_changes, count(*) FILTER (op = 'd') AS deletes,
  min(lsn) AS first_lsn, max(lsn) AS last_lsn, max(commit_ts) AS commit_ts, max(captured_ts) AS complete_ts
FROM changes
WHERE tx_id IS NOT NULL
GROUP BY tx_id
