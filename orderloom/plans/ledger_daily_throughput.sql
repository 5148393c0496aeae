-- Ledger rows per calendar day and order type, with distinct orders and processed rows.
SELECT CAST(processed_date AS DATE) AS day, order_type, count(*) AS rows,
       count(DISTINCT order_id) AS orders, count(*) FILTER (WHERE processed = '1') AS processed_1
FROM ledger GROUP BY 1, 2
