WITH logs AS (
  SELECT 'customers' AS table_name, * FROM customer_log
  UNION ALL BY NAME SELECT 'products' AS table_name, * FROM product_log
  UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM order_log
), changes AS (
  SELECT * FROM logs QUALIFY row_number() OVER (PARTITION BY table_name, id, lsn ORDER BY seq) = 1
), linked AS (
  SELECT table_name, id, lsn, op, lag(op) OVER (PARTITION BY table_name, id ORDER BY lsn) AS previous_op
  FROM changes
)
SELECT *,
  CASE WHEN op = 'u' AND coalesce(previous_op, 'd') = 'd' THEN 'update_of_absent'
       WHEN op = 'd' AND coalesce(previous_op, 'd') = 'd' THEN 'delete_of_absent'
       WHEN op = 'c' AND previous_op <> 'd' THEN 'insert_of_live'
       WHEN op NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op' END AS anomaly
FROM linked
WHERE anomaly IS NOT NULL
