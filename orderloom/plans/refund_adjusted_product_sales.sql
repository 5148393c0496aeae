-- Units and revenue per product and month of the original order, net of refunded line items.
WITH m AS (
  SELECT order_item_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_product_id') AS p,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_qty') AS q,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_total') AS t
  FROM item_meta WHERE meta_key IN ('_product_id', '_qty', '_line_total') GROUP BY order_item_id
), l AS (
  SELECT i.order_id,
         CASE WHEN regexp_matches(trim(m.p), '^-?[0-9]+$') THEN TRY_CAST(trim(m.p) AS BIGINT) END AS product_id,
         CASE WHEN regexp_matches(trim(m.q), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.q) AS DECIMAL(18,4)) END AS qty,
         CASE WHEN regexp_matches(trim(m.t), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.t) AS DECIMAL(18,2)) END AS line_total
  FROM order_items i LEFT JOIN m ON m.order_item_id = i.order_item_id
  WHERE i.order_item_type = 'line_item'
), s AS (
  SELECT CAST(date_trunc('month', o.post_date) AS DATE) AS month, l.product_id,
         CAST(sum(l.qty) AS DECIMAL(28,4)) AS sold_units, CAST(sum(l.line_total) AS DECIMAL(28,2)) AS sold_revenue
  FROM l JOIN posts o ON o.id = l.order_id
  WHERE o.post_type = 'shop_order' AND o.post_status IN ('wc-completed', 'wc-processing', 'wc-refunded')
    AND l.product_id IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT CAST(date_trunc('month', o.post_date) AS DATE) AS month, l.product_id,
         CAST(-sum(l.qty) AS DECIMAL(28,4)) AS refunded_units, CAST(-sum(l.line_total) AS DECIMAL(28,2)) AS refunded_amount
  FROM l JOIN posts f ON f.id = l.order_id AND f.post_type = 'shop_order_refund'
  JOIN posts o ON o.id = f.post_parent AND o.post_type = 'shop_order'
    AND o.post_status IN ('wc-completed', 'wc-processing', 'wc-refunded')
  WHERE l.product_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT coalesce(s.month, r.month) AS month, coalesce(s.product_id, r.product_id) AS product_id,
       s.sold_units, s.sold_revenue, r.refunded_units, r.refunded_amount,
       CAST(coalesce(s.sold_units, 0) - coalesce(r.refunded_units, 0) AS DECIMAL(28,4)) AS net_units,
       CAST(coalesce(s.sold_revenue, 0) - coalesce(r.refunded_amount, 0) AS DECIMAL(28,2)) AS net_revenue
FROM s FULL OUTER JOIN r ON r.month = s.month AND r.product_id = s.product_id
