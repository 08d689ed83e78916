WITH changes AS (
  SELECT * FROM product_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
), images AS (
  SELECT *, CASE WHEN op <> 'd' THEN name END AS after_name, CASE WHEN op <> 'd' THEN price END AS after_price
  FROM changes
)
SELECT id, lsn, op, lag(lsn) OVER in_order AS previous_lsn, lag(after_name) OVER in_order AS before_name,
  lag(after_price) OVER in_order AS before_price, after_name, after_price
FROM images
WINDOW in_order AS (PARTITION BY id ORDER BY lsn)
