-- Paid orders and revenue per month and buyer segment (guest, wholesale, retail).
WITH m AS (
  SELECT post_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_customer_user') AS c,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_total') AS t
  FROM post_meta WHERE meta_key IN ('_customer_user', '_order_total') GROUP BY post_id
), r AS (
  SELECT user_id,
         coalesce(replace(split_part(split_part(arg_min_null(meta_value, meta_id), ':', 5), ';', 1), '"', ''), '') AS role
  FROM user_meta WHERE meta_key = 'wp_capabilities' GROUP BY user_id
), x AS (
  SELECT p.post_date,
         CASE WHEN regexp_matches(trim(m.c), '^-?[0-9]+$') THEN TRY_CAST(trim(m.c) AS BIGINT) END AS customer,
         CASE WHEN regexp_matches(trim(m.t), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.t) AS DECIMAL(18,2)) END AS total
  FROM posts p LEFT JOIN m ON m.post_id = p.id
  WHERE p.post_type = 'shop_order' AND p.post_status IN ('wc-completed', 'wc-processing')
)
SELECT CAST(date_trunc('month', x.post_date) AS DATE) AS month,
       CASE WHEN x.customer = 0 THEN 'guest'
            WHEN r.role = 'wholesale_subscriber' THEN 'wholesale'
            ELSE 'retail' END AS segment,
       count(*) AS orders, CAST(sum(x.total) AS DECIMAL(28,2)) AS revenue
FROM x LEFT JOIN r ON r.user_id = x.customer
GROUP BY 1, 2
