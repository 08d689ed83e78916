WITH newest AS (
  SELECT DISTINCT *, count(*) OVER (PARTITION BY id) AS landed_rows
  FROM lake_orders
  WHERE id IS NOT NULL
  QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY id)
)
SELECT * EXCLUDE (landed_rows), count(*) OVER (PARTITION BY id) > 1 AS ambiguous, landed_rows FROM newest
