WITH changes AS (
  SELECT * FROM order_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
), referring AS (
  SELECT id, lsn, captured_ts, unnest(['customer_id', 'product_id']) AS column_name,
    unnest([customer_id, product_id]) AS parent_id
  FROM changes WHERE op <> 'd'
), parents AS (
  SELECT 'customer_id' AS column_name, id AS parent_id, min(captured_ts) AS parent_ts FROM customer_log GROUP BY id
  UNION ALL
  SELECT 'product_id', id, min(captured_ts) FROM product_log GROUP BY id
)
SELECT id AS order_id, lsn, column_name, parent_id, parent_ts,
  (epoch_us(parent_ts) - epoch_us(captured_ts)) // 1000 AS wait_ms
FROM referring LEFT JOIN parents USING (column_name, parent_id)
WHERE parent_id IS NOT NULL AND (parent_ts IS NULL OR parent_ts > captured_ts)
