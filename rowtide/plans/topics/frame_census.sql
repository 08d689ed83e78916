WITH frames AS (
  SELECT topic, msg_ts, octet_length(msg_value) AS size,
    CASE WHEN size >= 5 THEN ('0x' || substr(hex(msg_value), 1, 2))::INTEGER END AS magic,
    CASE WHEN size >= 5 THEN ('0x' || substr(hex(msg_value), 3, 8))::BIGINT END AS unsigned_id,
    unsigned_id - CASE WHEN unsigned_id >= 2147483648 THEN 4294967296 ELSE 0 END AS schema_id
  FROM topic_messages WHERE msg_value IS NOT NULL
)
SELECT topic, magic, frames.schema_id, version_no, count(*) AS messages,
  sum(greatest(size - 5, 0))::BIGINT AS payload_bytes, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM frames LEFT JOIN schema_versions v ON v.schema_id = frames.schema_id AND subject = topic || '-value'
GROUP BY ALL
