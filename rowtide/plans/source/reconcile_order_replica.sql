WITH replica AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, seq) = 1 AND op <> 'd'
)
SELECT coalesce(r.id, d.id) AS id,
  CASE WHEN r.id IS NULL THEN 'missing' WHEN d.id IS NULL THEN 'extra' ELSE 'different' END AS finding,
  CASE WHEN r.id = d.id THEN concat_ws(',',
    CASE WHEN r.customer_id IS DISTINCT FROM d.customer_id THEN 'customer_id' END,
    CASE WHEN r.product_id IS DISTINCT FROM d.product_id THEN 'product_id' END,
    CASE WHEN r.quantity IS DISTINCT FROM d.quantity THEN 'quantity' END) END AS differing,
  r.lsn AS replica_lsn, d.customer_id, d.product_id, d.quantity
FROM replica r FULL JOIN db_orders d ON r.id = d.id
WHERE differing IS DISTINCT FROM ''
