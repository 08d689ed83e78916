WITH changes AS (
  SELECT * FROM customer_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
), updates AS (
  SELECT *, lag(name) OVER in_order AS old_name, lag(email) OVER in_order AS old_email
  FROM changes
  WINDOW in_order AS (PARTITION BY id ORDER BY lsn)
  QUALIFY op = 'u' AND lag(op) OVER in_order <> 'd'
)
SELECT id, lsn, 'name' AS column_name, old_name AS old_value, name AS new_value, tx_id, commit_ts
FROM updates WHERE name IS DISTINCT FROM old_name
UNION ALL
SELECT id, lsn, 'email', old_email, email, tx_id, commit_ts
FROM updates WHERE email IS DISTINCT FROM old_email
