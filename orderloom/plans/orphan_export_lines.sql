-- Export lines whose order is not a shop-order post, with the reason.
SELECT i.order_item_id, i.order_id, i.order_item_type,
       CASE WHEN p.id IS NULL THEN 'missing' WHEN p.post_type = 'shop_order_refund' THEN 'refund'
            ELSE 'other_type' END AS reason
FROM order_items i LEFT JOIN posts p ON p.id = i.order_id
WHERE i.order_item_type IN ('line_item', 'shipping') AND (p.id IS NULL OR p.post_type <> 'shop_order')
