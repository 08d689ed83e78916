WITH listed AS (
  SELECT 'mydatabase.public.' || unnest(['customers', 'products', 'orders', 'orders_archive']) AS topic
), topics AS (
  SELECT topic FROM listed UNION SELECT topic FROM topic_messages
), latest AS (
  SELECT * FROM schema_versions QUALIFY row_number() OVER (PARTITION BY subject ORDER BY version_no DESC) = 1
)
SELECT topic,
  CASE WHEN topic NOT IN (SELECT topic FROM listed) THEN 'ignored'
       WHEN version_no IS NULL THEN 'skipped' ELSE 'bound' END AS status,
  version_no, schema_id,
  (SELECT count(*) FROM topic_messages m WHERE m.topic = topics.topic) AS messages
FROM topics LEFT JOIN latest ON subject = topic || '-value'
