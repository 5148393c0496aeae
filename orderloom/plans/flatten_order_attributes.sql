-- One row per shop order with its export attributes (lowest meta_id per key).
WITH m AS (
  SELECT post_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_email') AS billing_email,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_first_name') AS billing_first_name,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_last_name') AS billing_last_name,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_company') AS billing_company,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_address_1') AS billing_address_1,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_address_2') AS billing_address_2,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_city') AS billing_city,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_state') AS billing_state,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_postcode') AS billing_postcode,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_country') AS billing_country,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_phone') AS billing_phone,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_first_name') AS shipping_first_name,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_last_name') AS shipping_last_name,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_company') AS shipping_company,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_address_1') AS shipping_address_1,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_address_2') AS shipping_address_2,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_city') AS shipping_city,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_state') AS shipping_state,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_postcode') AS shipping_postcode,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_country') AS shipping_country,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_total') AS order_total,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_tax') AS order_tax,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_shipping') AS order_shipping,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_currency') AS order_currency,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_price') AS price,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_wholesale_price') AS wholesale_price,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_paid_date') AS paid_date,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_payment_method') AS payment_method,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_customer_user') AS customer_user,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_wc_moneris_card_type') AS wc_moneris_card_type,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_wc_moneris_card_expiry_date') AS wc_moneris_card_expiry_date,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_wc_moneris_receipt_id') AS wc_moneris_receipt_id,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_wc_moneris_account_four') AS wc_moneris_account_four,
         arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_wc_moneris_reference_num') AS wc_moneris_reference_num
  FROM post_meta GROUP BY post_id
)
SELECT p.id AS order_id, p.post_date, p.post_status, m.billing_email, m.billing_first_name, m.billing_last_name, m.billing_company, m.billing_address_1, m.billing_address_2, m.billing_city, m.billing_state, m.billing_postcode, m.billing_country, m.billing_phone, m.shipping_first_name, m.shipping_last_name, m.shipping_company, m.shipping_address_1, m.shipping_address_2, m.shipping_city, m.shipping_state, m.shipping_postcode, m.shipping_country, m.order_total, m.order_tax, m.order_shipping, m.order_currency, m.price, m.wholesale_price, m.paid_date, m.payment_method, m.customer_user, m.wc_moneris_card_type, m.wc_moneris_card_expiry_date, m.wc_moneris_receipt_id, m.wc_moneris_account_four, m.wc_moneris_reference_num
FROM posts p LEFT JOIN m ON m.post_id = p.id
WHERE p.post_type = 'shop_order'
