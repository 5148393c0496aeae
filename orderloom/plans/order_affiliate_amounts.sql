-- Amount of the highest-id shop referral per integer order reference.
SELECT CASE WHEN regexp_matches(trim(reference), '^-?[0-9]+$') THEN TRY_CAST(trim(reference) AS BIGINT) END AS order_id, coalesce(arg_max_null(amount, referral_id), '') AS affiliate_amount
FROM referrals WHERE context = 'woocommerce' AND CASE WHEN regexp_matches(trim(reference), '^-?[0-9]+$') THEN TRY_CAST(trim(reference) AS BIGINT) END IS NOT NULL
GROUP BY 1
