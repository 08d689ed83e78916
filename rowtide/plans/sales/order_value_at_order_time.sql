WITH changes AS (
  SELECT * FROM order_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
), prices AS (
  FROM (SELECT * FROM product_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1)
  QUALIFY lsn = max(lsn) OVER (PARTITION BY id, commit_ts)
), valued AS (
  SELECT o.id AS order_id, o.lsn, o.commit_ts AS ordered_ts, o.product_id, o.quantity, p.lsn AS price_lsn,
    CASE WHEN p.op <> 'd' THEN p.price END AS price
  FROM changes o ASOF LEFT JOIN prices p ON o.product_id = p.id AND o.commit_ts >= p.commit_ts
  WHERE o.op = 'c'
)
SELECT *, (quantity * price::DECIMAL(21, 2))::DECIMAL(21, 2) AS amount FROM valued
