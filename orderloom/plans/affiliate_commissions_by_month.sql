-- Referrals, commission and distinct referenced orders per affiliate, month and status.
SELECT affiliate_id, CAST(date_trunc('month', date) AS DATE) AS month, status,
       count(*) AS referrals,
       CAST(sum(CASE WHEN regexp_matches(trim(amount), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN TRY_CAST(trim(amount) AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS commission,
       count(DISTINCT trim(reference)) AS orders
FROM referrals GROUP BY 1, 2, 3
