-- First and last stored SKU per post.
SELECT post_id, arg_min_null(meta_value, meta_id) AS first_sku, arg_max_null(meta_value, meta_id) AS last_sku
FROM post_meta WHERE meta_key = '_sku' GROUP BY post_id
