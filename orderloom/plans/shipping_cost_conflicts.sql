-- Orders with two or more shipping items whose costs differ.
WITH c AS (
  SELECT order_item_id, arg_max_null(meta_value, meta_id) AS v FROM item_meta WHERE meta_key = 'cost' GROUP BY order_item_id
), s AS (
  SELECT i.order_id, i.order_item_id, CASE WHEN regexp_matches(trim(c.v), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(c.v) AS DECIMAL(18,2)) END AS cost
  FROM order_items i LEFT JOIN c ON c.order_item_id = i.order_item_id
  WHERE i.order_item_type = 'shipping'
)
SELECT order_id, count(*) AS shipping_items, count(DISTINCT cost) AS distinct_costs,
       arg_max_null(cost, order_item_id) AS charged_cost
FROM s GROUP BY order_id HAVING count(*) >= 2 AND count(DISTINCT cost) >= 2
