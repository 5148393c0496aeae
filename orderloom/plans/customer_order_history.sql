-- Paid orders per customer account (0 = guests): count, first and last order, spend.
WITH o AS (
  SELECT id AS order_id, post_date FROM posts
  WHERE post_type = 'shop_order' AND post_status IN ('wc-completed', 'wc-processing')
), m AS (
  SELECT post_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_customer_user') AS c,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_total') AS t
  FROM post_meta WHERE meta_key IN ('_customer_user', '_order_total') GROUP BY post_id
), x AS (
  SELECT o.post_date,
         CASE WHEN regexp_matches(trim(m.c), '^-?[0-9]+$') THEN TRY_CAST(trim(m.c) AS BIGINT) END AS customer_id,
         CASE WHEN regexp_matches(trim(m.t), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.t) AS DECIMAL(18,2)) END AS total
  FROM o LEFT JOIN m ON m.post_id = o.order_id
)
SELECT customer_id, count(*) AS orders, min(post_date) AS first_order, max(post_date) AS last_order,
       CAST(sum(total) AS DECIMAL(28,2)) AS spend
FROM x WHERE customer_id IS NOT NULL GROUP BY customer_id
