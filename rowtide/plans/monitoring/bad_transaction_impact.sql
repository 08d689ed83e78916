WITH RECURSIVE changes AS (
  FROM (SELECT * FROM order_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1)
  WHERE tx_id IS NOT NULL
), edges AS (
  SELECT tx_id, lead(tx_id) OVER (PARTITION BY id ORDER BY lsn) AS dependant FROM changes
  QUALIFY dependant IS NOT NULL
), reached(tx_id, hops) USING KEY (tx_id) AS (
  (SELECT tx_id, 0 FROM changes GROUP BY tx_id ORDER BY count(*) DESC, tx_id LIMIT 1)
  UNION ALL
  SELECT DISTINCT dependant, hops + 1
  FROM reached JOIN edges USING (tx_id)
  WHERE dependant NOT IN (SELECT tx_id FROM recurring.reached)
)
SELECT tx_id, hops, count(DISTINCT id) AS order_count FROM reached JOIN changes USING (tx_id) GROUP BY ALL
