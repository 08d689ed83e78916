WITH changes AS (
  SELECT * FROM order_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
), at_start AS (
  SELECT * FROM changes WHERE commit_ts < TIMESTAMPTZ '2025-10-13 00:00:00+00'
  QUALIFY lsn = max(lsn) OVER (PARTITION BY id) AND op <> 'd'
), at_end AS (
  SELECT * FROM changes WHERE commit_ts < TIMESTAMPTZ '2025-10-20 00:00:00+00'
  QUALIFY lsn = max(lsn) OVER (PARTITION BY id) AND op <> 'd'
)
SELECT coalesce(a.id, b.id) AS id,
  CASE WHEN a.id IS NULL THEN 'c' WHEN b.id IS NULL THEN 'd' ELSE 'u' END AS net_op,
  a.customer_id AS old_customer_id, a.product_id AS old_product_id, a.quantity AS old_quantity,
  b.customer_id AS new_customer_id, b.product_id AS new_product_id, b.quantity AS new_quantity
FROM at_start a FULL JOIN at_end b ON a.id = b.id
WHERE a.id IS DISTINCT FROM b.id OR a.customer_id IS DISTINCT FROM b.customer_id
  OR a.product_id IS DISTINCT FROM b.product_id OR a.quantity IS DISTINCT FROM b.quantity
