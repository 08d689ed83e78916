SELECT email, count(id) AS stored_rows, count(seq) AS pending_rows, min(id) AS first_id, min(seq) AS first_seq
FROM (FROM db_customers UNION ALL BY NAME FROM pending_inserts WHERE table_name = 'customers')
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
