-- Days between the first nightly run that could have exported an order and the one that recorded it.
WITH runs AS (
  SELECT CAST(processed_date AS DATE) AS day, min(processed_date) AS run_at FROM ledger GROUP BY 1
), exported AS (
  SELECT order_id, CAST(min(processed_date) AS DATE) AS exported_on FROM ledger WHERE processed = '1' GROUP BY order_id
), o AS (
  SELECT p.id AS order_id, (SELECT min(r.day) FROM runs r WHERE r.run_at > p.post_date) AS possible_on
  FROM posts p WHERE p.post_type = 'shop_order'
)
SELECT o.order_id, o.possible_on, e.exported_on, CAST(e.exported_on - o.possible_on AS INTEGER) AS delay_days
FROM o LEFT JOIN exported e ON e.order_id = o.order_id
