WITH logs AS (
  SELECT 'customers' AS table_name, * FROM customer_log
  UNION ALL BY NAME SELECT 'products' AS table_name, * FROM product_log
  UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM order_log
), changes AS (
  SELECT * FROM logs QUALIFY row_number() OVER (PARTITION BY table_name, id, lsn ORDER BY seq) = 1
), updates AS (
  SELECT table_name, id, concat_ws(',',
           CASE WHEN name IS DISTINCT FROM lag(name) OVER history THEN 'name' END,
           CASE WHEN email IS DISTINCT FROM lag(email) OVER history THEN 'email' END,
           CASE WHEN price IS DISTINCT FROM lag(price) OVER history THEN 'price' END,
           CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER history THEN 'customer_id' END,
           CASE WHEN product_id IS DISTINCT FROM lag(product_id) OVER history THEN 'product_id' END,
           CASE WHEN quantity IS DISTINCT FROM lag(quantity) OVER history THEN 'quantity' END) AS changed_columns
  FROM changes
  WINDOW history AS (PARTITION BY table_name, id ORDER BY lsn)
  QUALIFY op = 'u' AND lag(op) OVER history <> 'd'
)
SELECT table_name, changed_columns, count(*) AS updates, count(DISTINCT id) AS distinct_rows
FROM updates
GROUP BY ALL
