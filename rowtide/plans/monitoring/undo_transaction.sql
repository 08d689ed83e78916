WITH changes AS (
  SELECT *, CASE WHEN op <> 'd' THEN struct_pack(customer_id, product_id, quantity) END AS image
  FROM order_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
), suspect AS (
  SELECT tx_id FROM changes WHERE tx_id IS NOT NULL GROUP BY tx_id ORDER BY count(*) DESC, tx_id LIMIT 1
), linked AS (
  SELECT *, lag(image) OVER (PARTITION BY id ORDER BY lsn) AS restored,
         first_value(image) OVER (PARTITION BY id ORDER BY lsn DESC) AS present,
         count(*) FILTER (tx_id IS DISTINCT FROM (SELECT tx_id FROM suspect))
           OVER (PARTITION BY id ORDER BY lsn DESC) AS later_changes
  FROM changes
), firsts AS (
  SELECT * FROM linked JOIN suspect USING (tx_id) QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn) = 1
)
SELECT id, CASE WHEN present IS NULL THEN 'c' WHEN restored IS NULL THEN 'd' ELSE 'u' END AS undo_op,
       restored.customer_id, restored.product_id, restored.quantity, later_changes
FROM firsts WHERE restored IS DISTINCT FROM present
