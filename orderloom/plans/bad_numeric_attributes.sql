-- Numeric attribute rows whose value is NULL, empty or unparseable.
WITH a AS (
  SELECT 'item_meta' AS source, meta_id, order_item_id AS owner_id, meta_key, meta_value FROM item_meta
  WHERE meta_key IN ('_qty', '_line_total', '_line_subtotal', '_line_tax', '_product_id', '_variation_id', 'cost')
  UNION ALL
  SELECT 'post_meta', meta_id, post_id, meta_key, meta_value FROM post_meta
  WHERE meta_key IN ('_order_total', '_order_tax', '_order_shipping', '_customer_user')
), b AS (
  SELECT *, CASE WHEN meta_value IS NULL THEN 'null'
                 WHEN trim(meta_value) = '' THEN 'empty'
                 WHEN meta_key IN ('_product_id', '_variation_id', '_customer_user')
                      AND NOT regexp_matches(trim(meta_value), '^-?[0-9]+$') THEN 'not_numeric'
                 WHEN meta_key NOT IN ('_product_id', '_variation_id', '_customer_user')
                      AND NOT regexp_matches(trim(meta_value), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN 'not_numeric' END AS problem
  FROM a
)
SELECT * FROM b WHERE problem IS NOT NULL
