-- Last coupon name of every order in the item table, '' when none.
SELECT order_id,
       coalesce(arg_max(order_item_name, order_item_id) FILTER (WHERE order_item_type = 'coupon'), '') AS coupon_code
FROM order_items GROUP BY order_id
