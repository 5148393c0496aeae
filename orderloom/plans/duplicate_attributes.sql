-- Keys stored more than once for one owner, with distinct values (NULL counts as one).
WITH a AS (
  SELECT 'post_meta' AS source, meta_id, post_id AS owner_id, meta_key, meta_value FROM post_meta
  UNION ALL SELECT 'item_meta', meta_id, order_item_id, meta_key, meta_value FROM item_meta
  UNION ALL SELECT 'user_meta', meta_id, user_id, meta_key, meta_value FROM user_meta
)
SELECT source, owner_id, meta_key, count(*) AS n,
       count(DISTINCT meta_value) + max(CASE WHEN meta_value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(meta_id) AS first_meta_id, max(meta_id) AS last_meta_id
FROM a GROUP BY source, owner_id, meta_key HAVING count(*) >= 2
