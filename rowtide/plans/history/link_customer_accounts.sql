WITH RECURSIVE held AS (
  SELECT id AS node,
    nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS link
  FROM customer_log
), ties AS (
  SELECT node, min(node) OVER (PARTITION BY link) AS other FROM held WHERE link IS NOT NULL
), edges AS (
  SELECT node, other FROM ties UNION SELECT other, node FROM ties
), reach(node, origin) AS (
  SELECT node, node FROM held
  UNION
  SELECT other, origin FROM reach JOIN edges USING (node) WHERE other > origin
), grouped AS (
  SELECT node AS customer_id, min(origin) AS group_id FROM reach GROUP BY node
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
