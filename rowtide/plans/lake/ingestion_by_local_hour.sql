WITH landed AS (
  SELECT ingestion_ts, timezone('Europe/Warsaw', ingestion_ts) AS local_ts FROM lake_orders
)
SELECT date_trunc('hour', local_ts) AS local_hour,
  ((epoch_us(local_ts) - epoch_us(ingestion_ts)) // 60000000)::INTEGER AS utc_offset_minutes,
  count(*) AS landed_rows, count(DISTINCT ingestion_ts) AS batches
FROM landed
GROUP BY ALL
