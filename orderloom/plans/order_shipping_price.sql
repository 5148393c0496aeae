-- Name and cost of each order's highest-id shipping item.
WITH ls AS (
  SELECT order_id, max(order_item_id) AS ship_item_id, arg_max(order_item_name, order_item_id) AS shipping_code
  FROM order_items WHERE order_item_type = 'shipping' GROUP BY order_id
), c AS (
  SELECT order_item_id, arg_max_null(meta_value, meta_id) AS cost FROM item_meta WHERE meta_key = 'cost' GROUP BY order_item_id
)
SELECT ls.order_id, ls.ship_item_id, ls.shipping_code, c.cost AS shipping_cost, c.order_item_id IS NOT NULL AS has_cost
FROM ls LEFT JOIN c ON c.order_item_id = ls.ship_item_id
