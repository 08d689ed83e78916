WITH RECURSIVE held AS (
  SELECT tx_id AS node, id AS link FROM order_log WHERE tx_id IS NOT NULL
), ties AS (
  SELECT node, min(node) OVER (PARTITION BY link) AS other FROM held WHERE link IS NOT NULL
), edges AS (
  SELECT node, other FROM ties UNION SELECT other, node FROM ties
), reach(node, origin) AS (
  SELECT node, node FROM held
  UNION
  SELECT other, origin FROM reach JOIN edges USING (node) WHERE other > origin
), grouped AS (
  SELECT node AS tx_id, min(origin) AS group_id FROM reach GROUP BY node
)
SELECT tx_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
  row_number() OVER (PARTITION BY group_id ORDER BY last_lsn, tx_id) AS replay_no
FROM grouped JOIN (SELECT tx_id, max(lsn) AS last_lsn FROM order_log GROUP BY tx_id) USING (tx_id)
