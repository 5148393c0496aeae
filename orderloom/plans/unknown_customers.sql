-- Shop orders naming a non-guest customer id that has no user attributes.
WITH c AS (
  SELECT post_id, arg_min_null(meta_value, meta_id) AS customer_user
  FROM post_meta WHERE meta_key = '_customer_user' GROUP BY post_id
), x AS (
  SELECT p.id AS order_id, c.customer_user, CASE WHEN regexp_matches(trim(c.customer_user), '^-?[0-9]+$') THEN TRY_CAST(trim(c.customer_user) AS BIGINT) END AS user_id
  FROM posts p JOIN c ON c.post_id = p.id WHERE p.post_type = 'shop_order'
)
SELECT * FROM x WHERE user_id IS NOT NULL AND user_id <> 0
  AND user_id NOT IN (SELECT user_id FROM user_meta)
