WITH windowed AS (
  SELECT topic, msg_value, coalesce(octet_length(msg_value), 0) AS size,
    time_bucket(INTERVAL 15 MINUTE, timezone('UTC', msg_ts)) - to_minutes(unnest([0, 15, 30, 45])) AS utc_start
  FROM topic_messages
)
SELECT topic, timezone('UTC', utc_start) AS window_start, count(*) AS messages,
  count(*) - count(msg_value) AS tombstones, sum(size)::BIGINT AS value_bytes, max(size) AS largest_value
FROM windowed
GROUP BY ALL
