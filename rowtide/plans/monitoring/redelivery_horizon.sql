WITH logs AS (
  SELECT 'customers' AS table_name, id, lsn, seq, captured_ts FROM customer_log
  UNION ALL SELECT 'products', id, lsn, seq, captured_ts FROM product_log
  UNION ALL SELECT 'orders', id, lsn, seq, captured_ts FROM order_log
), redelivered AS (
  SELECT table_name, count(*) - 1 AS copies,
         (epoch_us(max(captured_ts)) - epoch_us(arg_min(captured_ts, seq)) + 86399999999) // 86400000000 AS horizon_days
  FROM logs
  GROUP BY table_name, id, lsn
  HAVING count(*) > 1
)
SELECT table_name, horizon_days, count(*) AS changes, sum(copies)::BIGINT AS copies,
       (SELECT count(*) FROM redelivered later
        WHERE later.table_name = own.table_name AND later.horizon_days > own.horizon_days) AS changes_missed
FROM redelivered own
GROUP BY table_name, horizon_days
