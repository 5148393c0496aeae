-- Ten products with the most units per month over paid orders; ties go to the lower id.
WITH o AS (
  SELECT id AS order_id, post_date FROM posts
  WHERE post_type = 'shop_order' AND post_status IN ('wc-completed', 'wc-processing')
), m AS (
  SELECT order_item_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_product_id') AS p,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_qty') AS q
  FROM item_meta WHERE meta_key IN ('_product_id', '_qty') GROUP BY order_item_id
), l AS (
  SELECT CAST(date_trunc('month', o.post_date) AS DATE) AS month,
         CASE WHEN regexp_matches(trim(m.p), '^-?[0-9]+$') THEN TRY_CAST(trim(m.p) AS BIGINT) END AS product_id,
         CASE WHEN regexp_matches(trim(m.q), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.q) AS DECIMAL(18,4)) END AS qty
  FROM order_items i JOIN o ON o.order_id = i.order_id
  LEFT JOIN m ON m.order_item_id = i.order_item_id
  WHERE i.order_item_type = 'line_item'
), u AS (
  SELECT month, product_id, CAST(sum(qty) AS DECIMAL(28,4)) AS units FROM l
  WHERE product_id IS NOT NULL AND qty IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY units DESC, product_id) AS INTEGER) AS rank,
         product_id, units FROM u
)
SELECT * FROM r WHERE rank <= 10
