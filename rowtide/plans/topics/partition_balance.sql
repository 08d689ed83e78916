WITH counted AS (
  SELECT *, count(msg_key) OVER (PARTITION BY topic, partition_no, msg_key) AS key_messages FROM topic_messages
)
SELECT topic, partition_no, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT msg_key) AS distinct_keys, max(key_messages) AS top_key_messages,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load
FROM counted GROUP BY topic, partition_no
