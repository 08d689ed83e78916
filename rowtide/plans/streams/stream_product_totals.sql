WITH standing AS (
  SELECT * FROM order_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, seq) = 1 AND op <> 'd'
)
SELECT product_id, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM standing
WHERE product_id IS NOT NULL
GROUP BY product_id
