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
)
SELECT seq, price, quantity,
  concat_ws(',', CASE WHEN bad_name THEN 'name' END, CASE WHEN bad_email THEN 'email' END,
    CASE WHEN bad_price THEN 'price' END, CASE WHEN bad_quantity THEN 'quantity' END) AS violations
FROM typed
