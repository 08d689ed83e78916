WITH loads AS (
  SELECT topic, msg_key, partition_no, count(*) AS held FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY ALL
)
SELECT topic, lower(hex(msg_key)) AS key_hex, count(*) AS partitions, sum(held)::BIGINT AS messages,
       first(partition_no ORDER BY held DESC, partition_no) AS home_partition,
       (sum(held) - max(held))::BIGINT AS strays
FROM loads GROUP BY topic, msg_key HAVING count(*) > 1
