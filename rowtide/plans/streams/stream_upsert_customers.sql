SELECT id, name, email, lsn, commit_ts
FROM customer_log
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, seq) = 1 AND op <> 'd'
