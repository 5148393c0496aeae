-- US invoice number of every shop order.
SELECT id AS order_id, 'WUS-' || CAST(id AS VARCHAR) AS invoice_no FROM posts WHERE post_type = 'shop_order'
