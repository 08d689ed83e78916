SELECT lag(ingestion_ts) OVER (ORDER BY ingestion_ts) AS stalled_from, ingestion_ts AS resumed_at,
  (epoch_us(resumed_at) - epoch_us(stalled_from)) // 1000000 AS gap_seconds, backlog_rows
FROM (SELECT ingestion_ts, count(*) AS backlog_rows FROM lake_orders GROUP BY ALL)
QUALIFY epoch_us(resumed_at) - epoch_us(stalled_from) > 7200000000
