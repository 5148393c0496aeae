-- Refunds of orders with a processed ledger row, with the running sum refunded per order.
WITH pv AS (
  SELECT post_id, meta_key, arg_min_null(meta_value, meta_id) AS v
  FROM post_meta WHERE meta_key IN ('_refund_amount', '_refund_reason', '_order_total') GROUP BY 1, 2
), pn AS (
  SELECT post_id, meta_key, v, CASE WHEN regexp_matches(trim(v, E' \t\n\r\v\f'), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                                    THEN TRY_CAST(trim(v, E' \t\n\r\v\f') AS DECIMAL(18,2)) END AS n
  FROM pv
)
SELECT r.id AS refund_id, r.post_parent AS order_id, 'WUS-' || r.post_parent AS invoice_no, r.post_date AS refund_date,
       a.n AS amount, coalesce(w.v, '') AS reason,
       CAST(sum(a.n) OVER (PARTITION BY r.post_parent ORDER BY r.post_date, r.id ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS refunded_to_date,
       t.n AS order_total
FROM posts r
LEFT JOIN pn a ON a.post_id = r.id AND a.meta_key = '_refund_amount'
LEFT JOIN pn w ON w.post_id = r.id AND w.meta_key = '_refund_reason'
LEFT JOIN pn t ON t.post_id = r.post_parent AND t.meta_key = '_order_total'
WHERE r.post_type = 'shop_order_refund'
  AND r.post_parent IN (SELECT id FROM posts WHERE post_type = 'shop_order')
  AND r.post_parent IN (SELECT order_id FROM ledger WHERE processed = '1')
