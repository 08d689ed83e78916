WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(price_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
      THEN TRY_CAST(regexp_replace(trim(price_text, ' '), '(\.[0-9]{3})[0-9]+', '\1') AS DECIMAL(10, 2))
    END AS price,
    CASE WHEN regexp_full_match(quantity_text, ' *[+-]?[0-9]+ *')
      THEN TRY_CAST(trim(quantity_text, ' ') AS INTEGER)
    END AS quantity,
    coalesce(length(name) > 100, false) AS bad_name,
    coalesce(length(email) > 100, false) AS bad_email,
    price_text IS NOT NULL AND price IS NULL AS bad_price,
    quantity_text IS NOT NULL AND quantity IS NULL AS bad_quantity
  FROM pending_inserts
), checked AS (
  SELECT *, CASE table_name WHEN 'customers' THEN bad_name OR bad_email
                            WHEN 'products' THEN bad_name OR bad_price
                            WHEN 'orders' THEN bad_quantity END AS is_bad
  FROM typed
), new_customers AS (
  SELECT seq, (SELECT coalesce(max(id), 0) FROM db_customers) + row_number() OVER (ORDER BY seq) AS id
  FROM (
    SELECT seq FROM checked ANTI JOIN db_customers USING (email)
    WHERE table_name = 'customers' AND NOT is_bad
    QUALIFY email IS NULL OR row_number() OVER (PARTITION BY email ORDER BY seq) = 1
  )
), new_products AS (
  SELECT seq, (SELECT coalesce(max(id), 0) FROM db_products) + row_number() OVER (ORDER BY seq) AS id
  FROM checked WHERE table_name = 'products' AND NOT is_bad
), new_orders AS (
  SELECT seq, (SELECT coalesce(max(id), 0) FROM db_orders) + row_number() OVER (ORDER BY seq) AS id
  FROM checked
  WHERE table_name = 'orders' AND NOT is_bad
    AND (customer_id IS NULL OR customer_id IN (SELECT id FROM db_customers UNION SELECT id FROM new_customers))
    AND (product_id IS NULL OR product_id IN (SELECT id FROM db_products UNION SELECT id FROM new_products))
)
SELECT seq, table_name,
  CASE WHEN is_bad IS NULL THEN 'unknown_table' WHEN is_bad THEN 'bad_value' WHEN id IS NOT NULL THEN 'inserted'
       WHEN table_name = 'customers' THEN 'duplicate_email' ELSE 'orphan' END AS outcome,
  id AS new_id,
  CASE WHEN id IS NOT NULL AND table_name = 'products' THEN price END AS price,
  CASE WHEN id IS NOT NULL AND table_name = 'orders' THEN quantity END AS quantity
FROM checked LEFT JOIN (FROM new_customers UNION ALL FROM new_products UNION ALL FROM new_orders) USING (seq)
