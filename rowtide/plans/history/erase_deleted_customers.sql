WITH marked AS (
  SELECT *, EXISTS (FROM customer_log d WHERE d.id = c.id AND d.op = 'd' AND d.lsn >= c.lsn) AS erased
  FROM customer_log c
)
SELECT seq, id, lsn, op, CASE WHEN NOT erased THEN name END AS name,
  CASE WHEN NOT erased THEN email END AS email, erased
FROM marked
