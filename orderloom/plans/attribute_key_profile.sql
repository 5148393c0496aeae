-- Rows, owners, NULL and empty values and longest value per attribute key.
WITH a AS (
  SELECT 'post_meta' AS source, meta_id, post_id AS owner_id, meta_key, meta_value FROM post_meta
  UNION ALL SELECT 'item_meta', meta_id, order_item_id, meta_key, meta_value FROM item_meta
  UNION ALL SELECT 'user_meta', meta_id, user_id, meta_key, meta_value FROM user_meta
)
SELECT source, meta_key, count(*) AS rows, count(DISTINCT owner_id) AS owners,
       count(*) FILTER (WHERE meta_value IS NULL) AS null_values,
       count(*) FILTER (WHERE trim(meta_value) = '') AS empty_values,
       CAST(max(length(meta_value)) AS INTEGER) AS max_length
FROM a GROUP BY source, meta_key
