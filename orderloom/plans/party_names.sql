-- Billing, shipping and payer names as printed in the feeds, untrimmed.
WITH m AS (
  SELECT post_id,
         coalesce(arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_company'), '') AS bc,
         coalesce(arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_first_name'), '') AS bf,
         coalesce(arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_last_name'), '') AS bl,
         coalesce(arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_company'), '') AS sc,
         coalesce(arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_first_name'), '') AS sf,
         coalesce(arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_last_name'), '') AS sl
  FROM post_meta GROUP BY post_id
)
SELECT p.id AS order_id,
       coalesce(m.bc, '') || ' ' || coalesce(m.bf, '') || ' ' || coalesce(m.bl, '') AS bill_name,
       coalesce(m.sc, '') || ' ' || coalesce(m.sf, '') || ' ' || coalesce(m.sl, '') AS ship_name,
       coalesce(m.bf, '') || ' ' || coalesce(m.bl, '') AS payer_name
FROM posts p LEFT JOIN m ON m.post_id = p.id WHERE p.post_type = 'shop_order'
