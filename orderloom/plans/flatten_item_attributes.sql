-- One row per order item with its eight attributes (lowest meta_id per key).
WITH m AS (
  SELECT order_item_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_product_id') AS product_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_variation_id') AS variation_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_subtotal') AS line_subtotal,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_subtotal_tax') AS line_subtotal_tax,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_tax') AS line_tax,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_total') AS line_total,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'cost') AS cost,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_qty') AS qty
  FROM item_meta GROUP BY order_item_id
)
SELECT i.order_item_id, m.product_id, m.variation_id, m.line_subtotal, m.line_subtotal_tax,
       m.line_tax, m.line_total, m.cost, m.qty
FROM order_items i LEFT JOIN m ON m.order_item_id = i.order_item_id
