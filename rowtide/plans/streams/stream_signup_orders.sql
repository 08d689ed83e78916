SELECT DISTINCT customer_id, c.commit_ts AS signup_ts, o.id AS order_id, o.commit_ts AS ordered_ts
FROM customer_log c JOIN order_log o ON c.id = customer_id
WHERE c.op = 'c' AND o.op = 'c' AND o.commit_ts BETWEEN c.commit_ts AND c.commit_ts + INTERVAL 1 HOUR
