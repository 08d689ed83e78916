WITH logs AS (
  SELECT 'customers' AS table_name, * FROM customer_log
  UNION ALL BY NAME SELECT 'products' AS table_name, * FROM product_log
  UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM order_log
), changes AS (
  SELECT * FROM logs QUALIFY row_number() OVER (PARTITION BY table_name, id, lsn ORDER BY seq) = 1
), counted AS (
  SELECT table_name, date_trunc('hour', timezone('UTC', commit_ts)) AS utc_hour, count(*) AS n
  FROM changes WHERE op <> 'r' GROUP BY ALL
), judged AS (
  SELECT * FROM counted QUALIFY utc_hour >= min(utc_hour) OVER (PARTITION BY table_name) + INTERVAL 168 HOUR
), looking_back AS (
  SELECT *, utc_hour - to_days(unnest([1, 2, 3, 4, 5, 6, 7])) AS earlier_hour FROM judged
)
SELECT h.table_name, timezone('UTC', h.utc_hour) AS hour_start, h.n AS changes,
  quantile_disc(coalesce(e.n, 0), 0.5) AS baseline
FROM looking_back h LEFT JOIN counted e ON e.table_name = h.table_name AND e.utc_hour = h.earlier_hour
GROUP BY h.table_name, h.utc_hour, h.n
HAVING h.n >= 5 AND h.n > 3 * baseline
