-- Pairs of products that share a paid order, with their lift over chance.
WITH im AS (
  SELECT order_item_id, arg_min_null(meta_value, meta_id) AS p
  FROM item_meta WHERE meta_key = '_product_id' GROUP BY order_item_id
), b AS (
  SELECT DISTINCT i.order_id, TRY_CAST(trim(im.p) AS BIGINT) AS product
  FROM order_items i JOIN im ON im.order_item_id = i.order_item_id
  WHERE i.order_item_type = 'line_item' AND regexp_matches(trim(im.p), '^-?[0-9]+$')
    AND i.order_id IN (SELECT id FROM posts WHERE post_type = 'shop_order'
                       AND post_status IN ('wc-completed', 'wc-processing'))
), n AS (SELECT product, count(*) AS orders FROM b WHERE product IS NOT NULL GROUP BY product),
t AS (SELECT count(DISTINCT order_id) AS all_orders FROM b WHERE product IS NOT NULL),
pairs AS (
  SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product < y.product GROUP BY 1, 2
)
SELECT product_a, product_b, pairs.orders, na.orders AS orders_a, nb.orders AS orders_b,
       CAST(pairs.orders AS DOUBLE) * t.all_orders / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM pairs JOIN n na ON na.product = product_a JOIN n nb ON nb.product = product_b CROSS JOIN t
