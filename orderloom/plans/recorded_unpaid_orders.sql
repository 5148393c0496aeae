-- Orders recorded as handled whose status keeps them out of every feed.
WITH r AS (
  SELECT order_id, min(processed_date) AS first_processed_date, count(*) AS ledger_rows
  FROM ledger WHERE processed = '1' AND order_type IN ('regular', 'shipping') GROUP BY order_id
)
SELECT r.order_id, p.post_status, r.first_processed_date, r.ledger_rows
FROM r JOIN posts p ON p.id = r.order_id
WHERE p.post_type = 'shop_order' AND p.post_status NOT IN ('wc-completed', 'wc-processing')
