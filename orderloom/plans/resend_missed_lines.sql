-- Paid regular and shipping lines that the ledger blocks but no feed carried.
WITH pid AS (
  SELECT order_item_id, trim(arg_min_null(meta_value, meta_id), E' \t\n\r\v\f') AS p
  FROM item_meta WHERE meta_key = '_product_id' GROUP BY 1
), sku AS (
  SELECT post_id, arg_min_null(meta_value, meta_id) AS sku FROM post_meta WHERE meta_key = '_sku' GROUP BY 1
), att AS (
  SELECT post_id,
         trim(arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_paid_date'), E' \t\n\r\v\f') AS paid,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_payment_method') AS method
  FROM post_meta WHERE meta_key IN ('_paid_date', '_payment_method') GROUP BY 1
), l AS (
  SELECT i.order_item_id, i.order_id,
         CASE WHEN i.order_item_type = 'shipping' THEN 'shipping'
              WHEN contains(s.sku, '-sub') THEN 'subscription' ELSE 'regular' END AS line_type
  FROM order_items i
  JOIN posts o ON o.id = i.order_id AND o.post_type = 'shop_order' AND o.post_status IN ('wc-completed', 'wc-processing')
  LEFT JOIN pid ON pid.order_item_id = i.order_item_id
  LEFT JOIN sku s ON s.post_id = CASE WHEN regexp_matches(pid.p, '^-?[0-9]+$') THEN TRY_CAST(pid.p AS BIGINT) END
  WHERE i.order_item_type IN ('line_item', 'shipping')
), r AS (
  SELECT order_id, order_type, max(processed_date) AS recorded_at, count(*) AS recorded
  FROM ledger WHERE processed = '1' GROUP BY 1, 2
), x AS (
  SELECT l.*, r.recorded_at, r.recorded,
         count(*) OVER (PARTITION BY l.order_id, l.line_type) AS lines,
         row_number() OVER (PARTITION BY l.order_id, l.line_type ORDER BY l.order_item_id DESC) AS place,
         coalesce(r.recorded_at < CASE WHEN regexp_matches(a.paid, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                                       THEN TRY_CAST(a.paid AS TIMESTAMP) END, false)
           AND a.method IS DISTINCT FROM 'cod' AS unsent
  FROM l JOIN r ON r.order_id = l.order_id AND r.order_type = l.line_type LEFT JOIN att a ON a.post_id = l.order_id
  WHERE l.line_type <> 'subscription'
)
SELECT order_item_id, order_id, line_type, recorded_at, CASE WHEN unsent THEN 'paid_later' ELSE 'added_later' END AS reason
FROM x WHERE unsent OR place <= lines - recorded
