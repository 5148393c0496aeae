-- Order items of the two exportable types, columns unchanged.
SELECT order_item_id, order_id, order_item_name, order_item_type
FROM order_items WHERE order_item_type IN ('line_item', 'shipping')
