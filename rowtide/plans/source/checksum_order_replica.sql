WITH deciding AS (
  SELECT * FROM order_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, seq) = 1
), paired AS (
  SELECT id, r.id AS replica_id, s.id AS source_id,
         (r.id, r.customer_id, r.product_id, r.quantity)
           IS NOT DISTINCT FROM (s.id, s.customer_id, s.product_id, s.quantity) AS same
  FROM (SELECT * FROM deciding WHERE op <> 'd') r FULL JOIN db_orders s USING (id)
)
SELECT id - (id % 100 + 100) % 100 AS first_id, count(replica_id) AS replica_rows, count(source_id) AS source_rows,
       bool_and(same) AS agree
FROM paired GROUP BY first_id
