WITH changes AS (
  SELECT * FROM customer_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
), turns AS (
  SELECT * FROM changes
  WINDOW in_order AS (PARTITION BY id ORDER BY lsn)
  QUALIFY op = 'd' OR lag(op, 1, 'd') OVER in_order = 'd'
    OR name IS DISTINCT FROM lag(name) OVER in_order OR email IS DISTINCT FROM lag(email) OVER in_order
), periods AS (
  SELECT *, lead(commit_ts) OVER (PARTITION BY id ORDER BY lsn) AS valid_to FROM turns
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY lsn) AS version_no, name, email,
  commit_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE op <> 'd'
