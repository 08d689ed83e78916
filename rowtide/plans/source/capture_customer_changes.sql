SELECT coalesce(a.id, b.id) AS id, CASE WHEN a.id IS NULL THEN 'c' WHEN b.id IS NULL THEN 'd' ELSE 'u' END AS op,
  a.name AS before_name, a.email AS before_email, b.name AS after_name, b.email AS after_email
FROM db_customers_old a FULL JOIN db_customers b ON a.id = b.id
WHERE a.id IS DISTINCT FROM b.id OR a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email
