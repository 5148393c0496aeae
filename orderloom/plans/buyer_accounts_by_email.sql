-- Shop orders per normalised billing e-mail: orders, guest orders, accounts, first order.
WITH m AS (
  SELECT post_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_email') AS e,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_customer_user') AS c
  FROM post_meta WHERE meta_key IN ('_billing_email', '_customer_user') GROUP BY post_id
), x AS (
  SELECT p.post_date, lower(trim(m.e)) AS email,
         CASE WHEN regexp_matches(trim(m.c), '^-?[0-9]+$') THEN TRY_CAST(trim(m.c) AS BIGINT) END AS customer
  FROM posts p LEFT JOIN m ON m.post_id = p.id
  WHERE p.post_type = 'shop_order'
)
SELECT email, count(*) AS orders, count(*) FILTER (WHERE customer = 0) AS guest_orders,
       count(DISTINCT CASE WHEN customer <> 0 THEN customer END) AS accounts,
       min(post_date) AS first_order
FROM x WHERE email IS NOT NULL AND email <> '' GROUP BY email
