-- Orders, paid and failed ones of every 24 hours that start at a full hour.
SELECT s.window_start, count(*) AS orders,
       count(*) FILTER (p.post_status IN ('wc-completed', 'wc-processing')) AS paid,
       count(*) FILTER (p.post_status = 'wc-failed') AS failed
FROM posts p, unnest(range(date_trunc('hour', p.post_date) - INTERVAL 23 HOUR, date_trunc('hour', p.post_date) + INTERVAL 1 HOUR,
                           INTERVAL 1 HOUR)) AS s(window_start)
WHERE p.post_type = 'shop_order'
GROUP BY s.window_start
