-- Ledger entries naming orders that have no post.
SELECT order_id, count(*) AS ledger_rows, list_sort(list_distinct(list(order_type))) AS order_types,
       max(processed_date) AS last_processed_date
FROM ledger WHERE order_id NOT IN (SELECT id FROM posts) GROUP BY order_id
