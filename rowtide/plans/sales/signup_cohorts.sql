WITH cohorts AS (
  SELECT id AS customer_id, date_trunc('week', timezone('UTC', min(commit_ts)))::DATE AS cohort_week
  FROM customer_log WHERE op = 'c' GROUP BY id
), active AS (
  SELECT cohort_week,
    ((date_trunc('week', timezone('UTC', commit_ts))::DATE - cohort_week) // 7)::INTEGER AS week_no,
    count(DISTINCT customer_id) AS active_customers
  FROM order_log JOIN cohorts USING (customer_id) WHERE op = 'c' GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention
FROM active JOIN (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_week)
WHERE week_no >= 0
