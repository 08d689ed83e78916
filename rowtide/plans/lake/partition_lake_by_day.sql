SELECT timezone('Europe/Warsaw', ingestion_ts)::DATE AS ingestion_date, count(*) AS landed_rows,
  count(*) - count(id) AS empty_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
  min(ingestion_ts) AS first_ts, max(ingestion_ts) AS last_ts
FROM lake_orders
GROUP BY ALL
