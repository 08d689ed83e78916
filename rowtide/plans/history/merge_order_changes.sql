WITH first_version AS (
  SELECT * FROM order_log WHERE captured_ts < TIMESTAMPTZ '2025-11-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, seq) = 1 AND op <> 'd'
), merged AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, seq) = 1 AND op <> 'd'
)
SELECT id, m.customer_id, m.product_id, m.quantity, m.lsn,
  CASE WHEN f.seq IS NULL THEN 'inserted' WHEN f.seq = m.seq THEN 'kept' ELSE 'updated' END AS merge_action
FROM merged m LEFT JOIN first_version f USING (id)
