WITH marked AS (
  SELECT *, commit_ts > lag(commit_ts) OVER in_time + INTERVAL 30 MINUTE AS opens
  FROM order_log
  WHERE op = 'c' AND customer_id IS NOT NULL
  WINDOW in_time AS (PARTITION BY customer_id ORDER BY commit_ts)
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY commit_ts) AS session_no FROM marked
)
SELECT customer_id, min(commit_ts) AS session_start, max(commit_ts) AS session_end, count(DISTINCT id) AS order_count
FROM numbered
GROUP BY customer_id, session_no
