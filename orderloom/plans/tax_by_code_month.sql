-- Tax items of paid shop orders per month and tax code: item count, tax and shipping tax.
WITH o AS (
  SELECT id AS order_id, post_date FROM posts
  WHERE post_type = 'shop_order' AND post_status IN ('wc-completed', 'wc-processing')
), m AS (
  SELECT order_item_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'tax_amount') AS a,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'shipping_tax_amount') AS s
  FROM item_meta WHERE meta_key IN ('tax_amount', 'shipping_tax_amount') GROUP BY order_item_id
)
SELECT CAST(date_trunc('month', o.post_date) AS DATE) AS month,
       split_part(i.order_item_name, '-', 3) AS tax_code,
       count(*) AS items,
       CAST(sum(CASE WHEN regexp_matches(trim(m.a), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.a) AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS tax,
       CAST(sum(CASE WHEN regexp_matches(trim(m.s), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.s) AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS shipping_tax
FROM order_items i JOIN o ON o.order_id = i.order_id
LEFT JOIN m ON m.order_item_id = i.order_item_id
WHERE i.order_item_type = 'tax'
GROUP BY 1, 2
