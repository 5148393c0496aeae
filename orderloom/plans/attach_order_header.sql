-- Export lines joined to their shop-order header.
SELECT i.order_item_id, i.order_id, i.order_item_type, p.post_date, p.post_status
FROM order_items i JOIN posts p ON p.id = i.order_id AND p.post_type = 'shop_order'
WHERE i.order_item_type IN ('line_item', 'shipping')
