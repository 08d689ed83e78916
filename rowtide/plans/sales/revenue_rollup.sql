WITH changes AS (
  SELECT * FROM order_log QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY seq) = 1
), standing AS (
  SELECT product_id, quantity,
    timezone('Europe/Warsaw', first_value(commit_ts) OVER (PARTITION BY id ORDER BY lsn))::DATE AS local_day
  FROM changes
  QUALIFY lsn = max(lsn) OVER (PARTITION BY id) AND op <> 'd'
), valued AS (
  SELECT local_day, date_trunc('month', local_day)::DATE AS local_month, quantity,
    quantity * price::DECIMAL(21, 2) AS amount
  FROM standing LEFT JOIN db_products ON id = product_id
)
SELECT ['day', 'month', 'total'][1 + grouping(local_day) + grouping(local_month)] AS grain,
  coalesce(local_day, local_month) AS period_start, count(*) AS order_count,
  coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS revenue,
  count(*) - count(amount) AS unpriced
FROM valued
GROUP BY ROLLUP (local_month, local_day)
