-- Units and line revenue per product over line items of paid shop orders.
WITH o AS (
  SELECT id AS order_id FROM posts
  WHERE post_type = 'shop_order' AND post_status IN ('wc-completed', 'wc-processing')
), m AS (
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
  FROM order_items i JOIN o ON o.order_id = i.order_id
  LEFT JOIN m ON m.order_item_id = i.order_item_id
  WHERE i.order_item_type = 'line_item'
)
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(qty) AS DECIMAL(28,4)) AS units, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue
FROM l WHERE product_id IS NOT NULL GROUP BY product_id
