-- Card brand label of every shop order from its stored card type.
WITH m AS (
  SELECT post_id, arg_min_null(meta_value, meta_id) AS card_type
  FROM post_meta WHERE meta_key = '_wc_moneris_card_type' GROUP BY post_id
)
SELECT p.id AS order_id, m.card_type,
       CASE WHEN lower(m.card_type) IN ('mc', 'mastercard') THEN 'MasterCard'
            WHEN lower(m.card_type) = 'visa' THEN 'Visa'
            WHEN lower(m.card_type) = 'amex' THEN 'American Express' END AS card_brand
FROM posts p LEFT JOIN m ON m.post_id = p.id WHERE p.post_type = 'shop_order'
