WITH changes AS (
  SELECT * FROM order_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
), known AS (
  SELECT * FROM changes WHERE op <> 'd' QUALIFY lsn = max(lsn) OVER (PARTITION BY id)
), lives AS (
  SELECT id, arg_max(op, lsn) = 'd' AS deleted, arg_min(commit_ts, lsn) AS first_ts,
    arg_max(commit_ts, lsn) AS changed_ts, count(*) AS changes
  FROM changes GROUP BY id
)
SELECT id, customer_id, product_id, quantity, deleted, first_ts, changed_ts, lives.changes
FROM lives LEFT JOIN known USING (id)
