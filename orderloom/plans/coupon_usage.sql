-- Uses, orders and discount per coupon code of shop orders (trimmed, lower-case).
WITH c AS (
  SELECT i.order_item_id, i.order_id, lower(trim(i.order_item_name)) AS code
  FROM order_items i
  WHERE i.order_item_type = 'coupon'
    AND i.order_id IN (SELECT id FROM posts WHERE post_type = 'shop_order')
), d AS (
  SELECT order_item_id, arg_min_null(meta_value, meta_id) AS v
  FROM item_meta WHERE meta_key = 'discount_amount' GROUP BY order_item_id
)
SELECT code, count(*) AS uses, count(DISTINCT order_id) AS orders,
       CAST(sum(CASE WHEN regexp_matches(trim(d.v), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN TRY_CAST(trim(d.v) AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS discount
FROM c LEFT JOIN d ON d.order_item_id = c.order_item_id GROUP BY code
