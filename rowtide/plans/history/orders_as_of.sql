WITH changes AS (
  SELECT * FROM order_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
)
SELECT id, customer_id, product_id, quantity, lsn, commit_ts
FROM changes
WHERE commit_ts <= TIMESTAMPTZ '2025-10-20 00:00:00+00'
QUALIFY lsn = max(lsn) OVER (PARTITION BY id) AND op <> 'd'
