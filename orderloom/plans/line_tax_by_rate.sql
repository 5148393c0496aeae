-- Tax per paid order and rate: from the lines' stored breakdowns, and from the order's tax items.
WITH im AS (
  SELECT order_item_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_tax_data') AS breakdown,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'rate_id') AS rate_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'tax_amount') AS tax_amount
  FROM item_meta WHERE meta_key IN ('_line_tax_data', 'rate_id', 'tax_amount') GROUP BY order_item_id
), items AS (
  SELECT i.order_id, i.order_item_type, CAST(date_trunc('month', o.post_date) AS DATE) AS month, im.*
  FROM order_items i JOIN posts o ON o.id = i.order_id AND o.post_type = 'shop_order' AND o.post_status IN ('wc-completed', 'wc-processing')
  LEFT JOIN im ON im.order_item_id = i.order_item_id
), totals AS (
  SELECT order_id, month, unnest(regexp_extract_all(
           regexp_extract(breakdown, 's:\d+:"total";a:\d+:\{((?:(?:i:[^;"{}]*|s:\d+:"[^"]*");(?:s:\d+:"[^"]*"|[di]:[^;"{}]*);)*)\}', 1),
           '(?:i:[^;"{}]*|s:\d+:"[^"]*");(?:s:\d+:"[^"]*"|[di]:[^;"{}]*);')) AS entry
  FROM items WHERE order_item_type IN ('line_item', 'fee')
), both_sides AS (
  SELECT order_id, month, trim(regexp_extract(entry, '^(?:i:|s:\d+:")([^;"]*)', 1)) AS rate,
         coalesce(TRY_CAST(trim(regexp_extract(entry, ';(?:s:\d+:"|[di]:)([^"]*?)"?;$', 1)) AS DECIMAL(28,6)), 0) AS line_tax, NULL AS item_tax
  FROM totals
  UNION ALL
  SELECT order_id, month, trim(rate_id), NULL, coalesce(TRY_CAST(trim(tax_amount) AS DECIMAL(28,6)), 0) FROM items WHERE order_item_type = 'tax'
)
SELECT order_id, CAST(rate AS BIGINT) AS rate_id, month, CAST(sum(line_tax) AS DECIMAL(28,6)) AS line_tax, CAST(sum(item_tax) AS DECIMAL(28,6)) AS item_tax
FROM both_sides WHERE regexp_matches(rate, '^-?[0-9]+$') GROUP BY order_id, CAST(rate AS BIGINT), month
