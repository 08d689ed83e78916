SELECT topic, partition_no, msg_offset, lower(hex(msg_key)) AS key_hex, octet_length(msg_value) AS value_bytes,
  count(*) OVER same_key - 1 AS superseded
FROM topic_messages
WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key, CASE WHEN msg_key IS NULL THEN msg_offset END)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
