SELECT seq, o.id AS order_id, customer_id, product_id, quantity, c.name AS customer_name, email,
  p.name AS product_name, price, (quantity * price::DECIMAL(21, 2))::DECIMAL(21, 2) AS amount
FROM order_log o
LEFT JOIN db_customers c ON c.id = customer_id
LEFT JOIN db_products p ON p.id = product_id
WHERE op <> 'd'
