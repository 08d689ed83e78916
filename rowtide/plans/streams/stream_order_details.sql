WITH current_customers AS (
  SELECT * FROM customer_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, seq) = 1 AND op <> 'd'
), current_products AS (
  SELECT * FROM product_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, seq) = 1 AND op <> 'd'
), current_orders AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, seq) = 1 AND op <> 'd'
)
SELECT o.id AS order_id, customer_id, product_id, quantity, c.name AS customer_name, email,
  p.name AS product_name, price, (quantity * price::DECIMAL(21, 2))::DECIMAL(21, 2) AS amount
FROM current_orders o
LEFT JOIN current_customers c ON c.id = customer_id
LEFT JOIN current_products p ON p.id = product_id
