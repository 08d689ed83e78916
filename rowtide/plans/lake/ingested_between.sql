SELECT *, timezone('Europe/Warsaw', ingestion_ts) AS local_ts
FROM lake_orders
WHERE local_ts >= TIMESTAMP '2024-10-21' AND local_ts < TIMESTAMP '2024-11-04'
