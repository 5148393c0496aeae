-- Latest plan counters that are negative, over-delivered or unbalanced.
WITH s AS (
  SELECT order_id, arg_max_null(order_qty, ledger_seq) AS order_qty,
         arg_max_null(processed_qty, ledger_seq) AS processed_qty,
         arg_max_null(remaining_qty, ledger_seq) AS remaining_qty
  FROM ledger WHERE order_type = 'subscription' GROUP BY order_id
), p AS (
  SELECT *, CASE WHEN remaining_qty < 0 THEN 'negative_remaining'
                 WHEN processed_qty > order_qty THEN 'over_delivered'
                 WHEN order_qty <> processed_qty + remaining_qty THEN 'unbalanced' END AS problem
  FROM s
)
SELECT * FROM p WHERE problem IS NOT NULL
