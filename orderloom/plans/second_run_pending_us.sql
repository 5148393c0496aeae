-- Lines still pending after one committed US run.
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
), st AS (
  SELECT order_id, arg_max_null(processed, ledger_seq) AS processed, arg_max_null(processed_date, ledger_seq) AS processed_date,
         arg_max_null(order_qty, ledger_seq) AS order_qty, arg_max_null(processed_qty, ledger_seq) AS processed_qty,
         arg_max_null(remaining_qty, ledger_seq) AS remaining_qty
  FROM ledger WHERE order_type = 'subscription' GROUP BY order_id
), pl AS (
  SELECT pend.order_id, pend.order_item_id,
         coalesce(TRY_CAST(regexp_extract(split_part(split_part(s.last_sku, '/', 2), 'm+', 1), '^([0-9]+)', 1) AS INTEGER), 0) AS m,
         coalesce(TRY_CAST(regexp_extract(split_part(split_part(s.last_sku, '/', 2), 'm+', 2), '^([0-9]+)', 1) AS INTEGER), 0) AS b
  FROM pend JOIN sku s ON s.post_id = pend.variation_ref
  WHERE pend.line_type = 'subscription' AND pend.order_id <> 0 AND s.last_sku IS NOT NULL AND s.last_sku <> ''
), g AS (
  SELECT order_id, list({'m': m, 'b': b} ORDER BY order_item_id) AS steps FROM pl GROUP BY order_id
), f AS (
  SELECT g.order_id, st.order_id IS NULL AS opened,
         list_reduce(g.steps, lambda acc, x:
           CASE WHEN acc.has THEN
             {'has': true, 'processed': acc.processed, 'processed_date': acc.processed_date, 'order_qty': acc.order_qty,
              'processed_qty': CASE WHEN coalesce(acc.processed_qty, 0) + 1 = x.m THEN coalesce(acc.processed_qty, 0) + 1 + x.b
                                    ELSE coalesce(acc.processed_qty, 0) + 1 END,
              'remaining_qty': CASE WHEN coalesce(acc.processed_qty, 0) + 1 = x.m THEN 0
                                    ELSE coalesce(acc.remaining_qty, 0) - 1 END}
           ELSE
             {'has': true, 'processed': '1', 'processed_date': TIMESTAMP '2024-01-01 00:00:00', 'order_qty': x.m + x.b,
              'processed_qty': 1, 'remaining_qty': x.m + x.b - 1}
           END,
           {'has': st.order_id IS NOT NULL, 'processed': st.processed, 'processed_date': st.processed_date,
            'order_qty': st.order_qty, 'processed_qty': st.processed_qty, 'remaining_qty': st.remaining_qty}) AS s
  FROM g LEFT JOIN st ON st.order_id = g.order_id
  WHERE (SELECT count(*) FROM pend) > 1
), gate AS (SELECT (SELECT count(*) FROM pend) > 1 AS ran)
SELECT pend.order_item_id, pend.order_id, pend.line_type FROM pend, gate
WHERE NOT gate.ran
   OR (pend.line_type IN ('regular', 'shipping') AND pend.order_id = 0)
   OR (pend.line_type = 'subscription'
       AND pend.order_id NOT IN (SELECT order_id FROM f WHERE s.processed = '1'))
