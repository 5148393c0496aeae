-- Shipping items of shop orders per method name: items, items with a cost, total and average cost.
WITH s AS (
  SELECT i.order_item_id, lower(trim(i.order_item_name)) AS method
  FROM order_items i
  WHERE i.order_item_type = 'shipping'
    AND i.order_id IN (SELECT id FROM posts WHERE post_type = 'shop_order')
), c AS (
  SELECT order_item_id, arg_max_null(meta_value, meta_id) AS v
  FROM item_meta WHERE meta_key = 'cost' GROUP BY order_item_id
), x AS (
  SELECT s.method,
         CASE WHEN regexp_matches(trim(c.v), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c.v) AS DECIMAL(18,2)) END AS cost
  FROM s LEFT JOIN c ON c.order_item_id = s.order_item_id
)
SELECT method, count(*) AS items, count(cost) AS with_cost, CAST(sum(cost) AS DECIMAL(28,2)) AS total_cost,
       CASE WHEN count(cost) > 0 THEN CAST(sum(cost) AS DOUBLE) / count(cost) END AS avg_cost
FROM x GROUP BY method
