-- Unit price of every product line from its lowest-meta_id total and quantity.
WITH m AS (
  SELECT order_item_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_qty') AS q,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_total') AS t
  FROM item_meta WHERE meta_key IN ('_qty', '_line_total') GROUP BY order_item_id
)
SELECT i.order_item_id,
       CASE WHEN CASE WHEN regexp_matches(trim(m.t), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.t) AS DOUBLE) END > 0 THEN CASE WHEN CASE WHEN regexp_matches(trim(m.q), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.q) AS DOUBLE) END <> 0 THEN CASE WHEN regexp_matches(trim(m.t), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.t) AS DOUBLE) END / CASE WHEN regexp_matches(trim(m.q), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(m.q) AS DOUBLE) END END
            ELSE 0.0 END AS unit_price
FROM order_items i LEFT JOIN m ON m.order_item_id = i.order_item_id
WHERE i.order_item_type = 'line_item'
