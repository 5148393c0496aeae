-- Latest subscription ledger row of each order (highest ledger_seq).
SELECT order_id,
       arg_max_null(processed, ledger_seq) AS processed,
       arg_max_null(processed_date, ledger_seq) AS processed_date,
       arg_max_null(order_qty, ledger_seq) AS order_qty,
       arg_max_null(processed_qty, ledger_seq) AS processed_qty,
       arg_max_null(remaining_qty, ledger_seq) AS remaining_qty
FROM ledger WHERE order_type = 'subscription' GROUP BY order_id
