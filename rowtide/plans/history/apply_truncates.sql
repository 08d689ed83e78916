WITH events AS (
    SELECT * FROM reload_changes
    WHERE op = 't' OR id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, if(op = 't', NULL, id), lsn ORDER BY seq) = 1
)
SELECT v.table_name, v.id, v.lsn, v.name, v.email, v.price, v.customer_id, v.product_id, v.quantity,
       v.commit_ts AS valid_from, e.commit_ts AS valid_to,
       CASE WHEN e.op = 't' THEN 'truncate' WHEN e.op = 'd' THEN 'delete' WHEN e.op IS NOT NULL THEN 'change' END AS ended_by
FROM events v
LEFT JOIN events e ON e.table_name = v.table_name AND e.lsn > v.lsn AND (e.op = 't' OR e.id = v.id)
WHERE v.op NOT IN ('t', 'd')
QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY e.lsn, e.op <> 't') = 1
