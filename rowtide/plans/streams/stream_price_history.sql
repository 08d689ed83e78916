WITH changes AS (
  SELECT * FROM product_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
)
SELECT id AS product_id, lsn, price, commit_ts AS valid_from,
  lead(commit_ts) OVER (PARTITION BY id ORDER BY lsn) AS valid_to
FROM changes
QUALIFY op <> 'd'
