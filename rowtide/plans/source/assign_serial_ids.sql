SELECT seq, (SELECT coalesce(max(id), 0) FROM db_orders) + row_number() OVER (ORDER BY seq) AS id,
  customer_id, product_id, quantity_text
FROM pending_inserts
WHERE table_name = 'orders'
