-- Rows held by each table of the run's snapshot.
SELECT 'posts' AS table_name, count(*) AS row_count FROM posts
UNION ALL SELECT 'post_meta', count(*) FROM post_meta
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'item_meta', count(*) FROM item_meta
UNION ALL SELECT 'user_meta', count(*) FROM user_meta
UNION ALL SELECT 'referrals', count(*) FROM referrals
UNION ALL SELECT 'ledger', count(*) FROM ledger
