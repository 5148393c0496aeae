-- Tax code of each order from its lowest-id tax item's label.
SELECT order_id, split_part(arg_min(order_item_name, order_item_id), '-', 3) AS tax_code
FROM order_items WHERE order_item_type = 'tax' GROUP BY order_id
