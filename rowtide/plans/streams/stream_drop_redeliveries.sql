SELECT DISTINCT id, lsn, tx_id, op, commit_ts, customer_id, product_id, quantity FROM order_log
