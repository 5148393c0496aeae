-- The US ledger that nightly runs at 02:15 would have written, starting from an empty one.
WITH RECURSIVE im AS (
  SELECT order_item_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_product_id') AS p,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_variation_id') AS v
  FROM item_meta WHERE meta_key IN ('_product_id', '_variation_id') GROUP BY order_item_id
), sku AS (
  SELECT post_id, arg_min_null(meta_value, meta_id) AS first_sku, arg_max_null(meta_value, meta_id) AS last_sku
  FROM post_meta WHERE meta_key = '_sku' GROUP BY post_id
), l AS (
  SELECT i.order_id, CAST(o.post_date - INTERVAL '2 hours 15 minutes' AS DATE) + 1 AS night,
         CASE WHEN i.order_item_type = 'shipping' THEN 'shipping'
              WHEN contains(s.first_sku, '-sub') THEN 'subscription' ELSE 'regular' END AS order_type,
         coalesce(v.last_sku, '') <> '' AS has_plan
  FROM order_items i
  JOIN posts o ON o.id = i.order_id AND o.post_type = 'shop_order'
  LEFT JOIN im ON im.order_item_id = i.order_item_id
  LEFT JOIN sku s ON s.post_id = CASE WHEN regexp_matches(trim(im.p), '^-?[0-9]+$') THEN TRY_CAST(trim(im.p) AS BIGINT) END
  LEFT JOIN sku v ON v.post_id = CASE WHEN regexp_matches(trim(im.v), '^-?[0-9]+$') THEN TRY_CAST(trim(im.v) AS BIGINT) END
  WHERE i.order_item_type IN ('line_item', 'shipping')
), pairs AS (
  SELECT order_id, order_type, night, count(*) AS lines,
         order_id <> 0 AND (order_type <> 'subscription' OR bool_or(has_plan)) AS recordable
  FROM l GROUP BY order_id, order_type, night
), nights AS (
  SELECT night, row_number() OVER (ORDER BY night) AS n,
         coalesce(sum(lines) FILTER (WHERE recordable), 0) AS new_lines, coalesce(sum(lines) FILTER (WHERE NOT recordable), 0) AS new_stuck
  FROM pairs GROUP BY night
), walk AS (
  SELECT CAST(0 AS BIGINT) AS n, CAST(NULL AS DATE) AS night, CAST(0 AS HUGEINT) AS waiting, CAST(0 AS HUGEINT) AS stuck, false AS runs
  UNION ALL
  SELECT x.n, x.night, CASE WHEN w.waiting + x.new_lines + w.stuck + x.new_stuck > 1 THEN 0 ELSE w.waiting + x.new_lines END,
         w.stuck + x.new_stuck, w.waiting + x.new_lines + w.stuck + x.new_stuck > 1
  FROM walk w JOIN nights x ON x.n = w.n + 1
)
SELECT p.order_id, p.order_type, 'WUS-' || CAST(p.order_id AS VARCHAR) AS invoice_no,
       CAST(min(w.night) AS TIMESTAMP) + INTERVAL '2 hours 15 minutes' AS processed_date,
       CASE WHEN p.order_type = 'subscription' THEN 1 ELSE any_value(p.lines) END AS ledger_rows
FROM pairs p JOIN walk w ON w.runs AND w.night >= p.night
WHERE p.recordable
GROUP BY p.order_id, p.order_type
