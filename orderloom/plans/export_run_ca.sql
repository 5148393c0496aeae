-- Counts of one CA export run at 2024-01-01.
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
), cu AS (
  SELECT post_id, arg_min_null(meta_value, meta_id) AS c FROM post_meta WHERE meta_key = '_customer_user' GROUP BY post_id
), r AS (
  SELECT user_id, coalesce(replace(split_part(split_part(arg_min_null(meta_value, meta_id), ':', 5), ';', 1), '"', ''), '') AS role FROM user_meta WHERE meta_key = 'wp_capabilities' GROUP BY user_id
), orole AS (
  SELECT cu.post_id AS order_id, r.role FROM cu LEFT JOIN r ON r.user_id = CASE WHEN regexp_matches(trim(cu.c), '^-?[0-9]+$') THEN TRY_CAST(trim(cu.c) AS BIGINT) END
), n AS (SELECT count(*) AS pending FROM pend), c AS (
  SELECT count(*) FILTER (WHERE pend.post_status IN ('wc-processing')) AS pick_lines,
         count(DISTINCT pend.order_id) FILTER (WHERE pend.post_status IN ('wc-processing')
                                               AND coalesce(orole.role, '') <> 'wholesale_subscriber') AS packed_orders,
         count(*) FILTER (WHERE pend.post_status IN ('wc-processing')) AS report_rows,
         count(DISTINCT pend.order_id) FILTER (WHERE pend.post_status IN ('wc-completed', 'wc-processing')) AS payment_rows,
         count(*) FILTER (WHERE pend.line_type IN ('regular', 'shipping') AND pend.order_id <> 0) AS ledger_rows
  FROM pend LEFT JOIN orole ON orole.order_id = pend.order_id
)
SELECT (SELECT count(*) FROM l) AS lines_scanned, n.pending AS lines_pending, n.pending > 1 AS exported,
       CASE WHEN n.pending > 1 THEN c.pick_lines + 1 * c.packed_orders ELSE 0 END AS warehouse_rows,
       CASE WHEN n.pending > 1 THEN c.report_rows ELSE 0 END AS report_rows,
       CASE WHEN n.pending > 1 THEN c.payment_rows ELSE 0 END AS payment_rows,
       CASE WHEN n.pending > 1 THEN c.ledger_rows ELSE 0 END AS ledger_rows
FROM n, c
