-- Paid orders whose total differs from items, tax and shipping by a cent or more, or is no number.
WITH iv AS (
  SELECT order_item_id, trim(arg_min_null(meta_value, meta_id), E' \t\n\r\v\f') AS v
  FROM item_meta WHERE meta_key = '_line_total' GROUP BY 1
), it AS (
  SELECT i.order_id,
         sum(CASE WHEN regexp_matches(v, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v AS DECIMAL(18,4)) END) AS t
  FROM order_items i JOIN iv ON iv.order_item_id = i.order_item_id
  WHERE i.order_item_type IN ('line_item', 'fee') GROUP BY 1
), pv AS (
  SELECT post_id, meta_key, trim(arg_min_null(meta_value, meta_id), E' \t\n\r\v\f') AS v
  FROM post_meta WHERE meta_key IN ('_order_total', '_order_tax', '_order_shipping', '_order_shipping_tax') GROUP BY 1, 2
), pn AS (
  SELECT post_id, meta_key,
         CASE WHEN regexp_matches(v, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v AS DECIMAL(18,4)) END AS n
  FROM pv
), o AS (
  SELECT p.id AS order_id, CAST(coalesce(it.t, 0) AS DECIMAL(28,4)) AS items_total,
         coalesce((SELECT sum(n) FROM pn WHERE pn.post_id = p.id AND pn.meta_key <> '_order_total'), 0) AS charges,
         (SELECT max(n) FROM pn WHERE pn.post_id = p.id AND pn.meta_key = '_order_total') AS order_total
  FROM posts p LEFT JOIN it ON it.order_id = p.id
  WHERE p.post_type = 'shop_order' AND p.post_status IN ('wc-completed', 'wc-processing')
)
SELECT order_id, items_total, CAST(items_total + charges AS DECIMAL(28,4)) AS expected, order_total,
       CAST(order_total - (items_total + charges) AS DECIMAL(28,4)) AS difference
FROM o WHERE order_total IS NULL OR abs(order_total - (items_total + charges)) >= 0.01
