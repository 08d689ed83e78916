WITH logs AS (
  SELECT 'customers' AS table_name, * FROM customer_log
  UNION ALL BY NAME SELECT 'products' AS table_name, * FROM product_log
  UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM order_log
), judged AS (
  SELECT table_name, timezone('UTC', captured_ts)::DATE AS capture_date,
    seq > min(seq) OVER (PARTITION BY table_name, id, lsn) AS is_resent,
    lsn < max(lsn) OVER (PARTITION BY table_name, id ORDER BY seq) AS is_overtaken,
    commit_ts + INTERVAL 10 MINUTE < max(commit_ts) OVER (PARTITION BY table_name ORDER BY seq) AS is_late
  FROM logs
)
SELECT table_name, capture_date, count(*) AS deliveries, count(*) FILTER (is_resent) AS resent,
  count(*) FILTER (is_overtaken AND NOT is_resent) AS overtaken, count(*) FILTER (is_late AND NOT is_resent) AS late
FROM judged
GROUP BY ALL
