-- First pending line of each paid order with what was charged, when the run gate opens.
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
), f AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS rn FROM pend
  WHERE post_status IN ('wc-completed', 'wc-processing')
), tot AS (
  SELECT post_id, arg_min_null(meta_value, meta_id) AS v FROM post_meta WHERE meta_key = '_order_total' GROUP BY post_id
), ls AS (
  SELECT order_id, max(order_item_id) AS ship_item_id FROM order_items WHERE order_item_type = 'shipping' GROUP BY order_id
), c AS (
  SELECT order_item_id, arg_max_null(meta_value, meta_id) AS cost FROM item_meta WHERE meta_key = 'cost' GROUP BY order_item_id
)
SELECT 'WUS-' || CAST(f.order_id AS VARCHAR) AS invoice_no, f.post_date AS order_date, f.order_item_id,
       CASE WHEN f.order_item_type = 'shipping' THEN '1' ELSE f.q END AS qty,
       CASE WHEN f.order_item_type = 'shipping' THEN coalesce(CASE WHEN regexp_matches(trim(c.cost), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c.cost) AS DOUBLE) END, 0.0)
            WHEN CASE WHEN regexp_matches(trim(f.t), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(f.t) AS DOUBLE) END > 0 THEN CASE WHEN CASE WHEN regexp_matches(trim(f.q), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(f.q) AS DOUBLE) END <> 0 THEN CASE WHEN regexp_matches(trim(f.t), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(f.t) AS DOUBLE) END / CASE WHEN regexp_matches(trim(f.q), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(f.q) AS DOUBLE) END END
            ELSE 0.0 END AS unit_price,
       tot.v AS order_total
FROM f LEFT JOIN tot ON tot.post_id = f.order_id
LEFT JOIN ls ON ls.order_id = f.order_id
LEFT JOIN c ON c.order_item_id = ls.ship_item_id
WHERE f.rn = 1 AND (SELECT count(*) FROM pend) > 1
