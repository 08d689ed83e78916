SELECT id, NULL::BIGINT AS seq, name, email FROM db_customers
UNION ALL
SELECT NULL, seq, name, email
FROM pending_inserts ANTI JOIN db_customers USING (email)
WHERE table_name = 'customers'
QUALIFY email IS NULL OR row_number() OVER (PARTITION BY email ORDER BY seq) = 1
