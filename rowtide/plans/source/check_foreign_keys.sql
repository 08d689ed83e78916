SELECT id AS order_id, 'customer_id' AS column_name, customer_id AS missing_id
FROM db_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM db_customers)
UNION ALL
SELECT id, 'product_id', product_id
FROM db_orders WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM db_products)
