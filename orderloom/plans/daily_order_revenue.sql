-- Orders and revenue per calendar day and status from the lowest-meta_id order total.
WITH o AS (
  SELECT id AS order_id, post_date, post_status FROM posts WHERE post_type = 'shop_order'
), t AS (
  SELECT post_id, arg_min_null(meta_value, meta_id) AS v
  FROM post_meta WHERE meta_key = '_order_total' GROUP BY post_id
), x AS (
  SELECT o.*, CASE WHEN regexp_matches(trim(t.v), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                   THEN TRY_CAST(trim(t.v) AS DECIMAL(18,2)) END AS total
  FROM o LEFT JOIN t ON t.post_id = o.order_id
)
SELECT CAST(post_date AS DATE) AS day, post_status, count(*) AS orders,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue, count(*) FILTER (WHERE total IS NULL) AS missing_totals
FROM x GROUP BY 1, 2
