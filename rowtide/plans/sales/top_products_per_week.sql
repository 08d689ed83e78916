WITH changes AS (
  SELECT * FROM order_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
), sold AS (
  SELECT date_trunc('week', timezone('UTC', commit_ts))::DATE AS week_start, product_id,
    sum(quantity)::BIGINT AS units, count(*) AS order_count
  FROM changes WHERE op = 'c' AND product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY units DESC, product_id))::INTEGER AS place,
  product_id, name, units, order_count
FROM sold LEFT JOIN db_products ON id = product_id
QUALIFY place <= 10
