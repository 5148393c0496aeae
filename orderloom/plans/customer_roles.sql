-- First role of each user's lowest-meta_id role map.
SELECT user_id, coalesce(replace(split_part(split_part(arg_min_null(meta_value, meta_id), ':', 5), ';', 1), '"', ''), '') AS role
FROM user_meta WHERE meta_key = 'wp_capabilities' GROUP BY user_id
