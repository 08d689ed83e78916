WITH logs AS (
  SELECT 'customers' AS table_name, * FROM customer_log
  UNION ALL BY NAME SELECT 'products' AS table_name, * FROM product_log
  UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM order_log
), changes AS (
  SELECT * FROM logs QUALIFY row_number() OVER (PARTITION BY table_name, id, lsn ORDER BY seq) = 1
), linked AS (
  SELECT *, lag(op, 1, 'd') OVER (PARTITION BY table_name, id ORDER BY lsn) <> 'd' AS was_live FROM changes
), days AS (
  SELECT table_name, timezone('UTC', commit_ts)::DATE AS commit_date, count(*) AS changes,
    count(*) FILTER (op <> 'd' AND NOT was_live) AS added, count(*) FILTER (op = 'd' AND was_live) AS removed
  FROM linked GROUP BY ALL
)
SELECT *, (sum(added - removed) OVER (PARTITION BY table_name ORDER BY commit_date))::BIGINT AS live_rows FROM days
