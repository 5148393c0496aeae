-- Plan terms from each post's last non-empty SKU: '<code>/<months>m+<bonus>'.
WITH s AS (
  SELECT post_id, arg_max_null(meta_value, meta_id) AS plan_sku FROM post_meta WHERE meta_key = '_sku' GROUP BY post_id
), p AS (
  SELECT post_id, plan_sku,
         coalesce(TRY_CAST(regexp_extract(split_part(split_part(plan_sku, '/', 2), 'm+', 1), '^([0-9]+)', 1) AS INTEGER), 0) AS months,
         coalesce(TRY_CAST(regexp_extract(split_part(split_part(plan_sku, '/', 2), 'm+', 2), '^([0-9]+)', 1) AS INTEGER), 0) AS bonus
  FROM s WHERE plan_sku IS NOT NULL AND plan_sku <> ''
)
SELECT post_id, plan_sku, months, bonus, months + bonus AS order_qty FROM p
