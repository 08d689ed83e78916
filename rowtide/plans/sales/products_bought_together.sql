WITH held AS (
  SELECT DISTINCT tx_id, customer_id, product_id FROM order_log
  WHERE op = 'c' AND tx_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM held
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b
  FROM counted a JOIN counted b USING (tx_id, customer_id)
  WHERE a.product_id < b.product_id
  GROUP BY ALL
)
SELECT *, together * (SELECT count(DISTINCT [tx_id, customer_id]) FROM held) / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE together >= 2
