WITH columns(table_name, column_name) AS (
  VALUES ('customers', 'id'), ('customers', 'name'), ('customers', 'email'),
    ('products', 'id'), ('products', 'name'), ('products', 'price'),
    ('orders', 'id'), ('orders', 'customer_id'), ('orders', 'product_id'), ('orders', 'quantity')
), cells(table_name, column_name, value, is_cell) AS (
  SELECT 'customers', unnest(['id', 'name', 'email']), unnest([id::TEXT, name, email]), true FROM db_customers
  UNION ALL
  SELECT 'products', unnest(['id', 'name', 'price']), unnest([id::TEXT, name, price::TEXT]), true FROM db_products
  UNION ALL
  SELECT 'orders', unnest(['id', 'customer_id', 'product_id', 'quantity']),
    unnest([id, customer_id, product_id, quantity])::TEXT, true
  FROM db_orders
), counted AS (
  SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS times FROM cells
)
SELECT table_name, column_name, count(is_cell) AS row_count, count(is_cell) - count(value) AS null_count,
  count(DISTINCT value) AS distinct_count, coalesce(max(times), 0) AS top_count,
  (max(length(value)) FILTER (column_name IN ('name', 'email')))::INTEGER AS max_length
FROM columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
