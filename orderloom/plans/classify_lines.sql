-- Ledger type of every export line, by item type and the product SKU's '-sub' marker.
WITH im AS (
  SELECT order_item_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_product_id') AS p,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_variation_id') AS v,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_qty') AS q,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_total') AS t
  FROM item_meta WHERE meta_key IN ('_product_id', '_variation_id', '_qty', '_line_total')
  GROUP BY order_item_id
), sku AS (
  SELECT post_id, arg_min_null(meta_value, meta_id) AS first_sku, arg_max_null(meta_value, meta_id) AS last_sku
  FROM post_meta WHERE meta_key = '_sku' GROUP BY post_id
), l AS (
  SELECT i.order_item_id, i.order_id, i.order_item_name, i.order_item_type, im.q, im.t,
         CASE WHEN regexp_matches(trim(im.v), '^-?[0-9]+$') THEN TRY_CAST(trim(im.v) AS BIGINT) END AS variation_ref, s.first_sku AS product_sku,
         CASE WHEN i.order_item_type = 'shipping' THEN 'shipping'
              WHEN contains(s.first_sku, '-sub') THEN 'subscription' ELSE 'regular' END AS line_type
  FROM order_items i
  LEFT JOIN im ON im.order_item_id = i.order_item_id
  LEFT JOIN sku s ON s.post_id = CASE WHEN regexp_matches(trim(im.p), '^-?[0-9]+$') THEN TRY_CAST(trim(im.p) AS BIGINT) END
  WHERE i.order_item_type IN ('line_item', 'shipping')
), h AS (
  SELECT id AS order_id, post_date, post_status FROM posts WHERE post_type = 'shop_order'
), pend AS (
  SELECT l.*, h.post_date, h.post_status FROM l JOIN h ON h.order_id = l.order_id
  WHERE NOT EXISTS (SELECT 1 FROM ledger g WHERE g.processed = '1' AND g.order_id = l.order_id
                    AND g.order_type = l.line_type)
)
SELECT order_item_id, order_id, line_type FROM l
