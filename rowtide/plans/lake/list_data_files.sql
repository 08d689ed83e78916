SELECT object_key, split_part(object_key, '/', 2) AS topic, last_modified, octet_length(file_bytes) AS size_bytes,
  row_number() OVER (PARTITION BY topic ORDER BY last_modified DESC, object_key) AS recency
FROM lake_objects
WHERE object_key LIKE 'output/%/%' AND ends_with(object_key, '.parquet') AND NOT contains(object_key, '/_')
