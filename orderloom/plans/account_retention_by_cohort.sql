-- Accounts that order again, by the month of their first paid order and months since.
WITH m AS (
  SELECT post_id, arg_min_null(meta_value, meta_id) AS c
  FROM post_meta WHERE meta_key = '_customer_user' GROUP BY post_id
), o AS (
  SELECT TRY_CAST(trim(m.c) AS BIGINT) AS account, CAST(date_trunc('month', p.post_date) AS DATE) AS month
  FROM posts p JOIN m ON m.post_id = p.id
  WHERE p.post_type = 'shop_order' AND p.post_status IN ('wc-completed', 'wc-processing')
    AND regexp_matches(trim(m.c), '^-?[0-9]+$')
), f AS (SELECT account, min(month) AS cohort FROM o WHERE account <> 0 GROUP BY account),
s AS (SELECT cohort, count(*) AS accounts FROM f GROUP BY cohort)
SELECT f.cohort, CAST(date_diff('month', f.cohort, o.month) AS INTEGER) AS months_since, s.accounts,
       count(DISTINCT o.account) AS active, count(*) AS orders,
       CAST(count(DISTINCT o.account) AS DOUBLE) / s.accounts AS share
FROM o JOIN f USING (account) JOIN s ON s.cohort = f.cohort GROUP BY f.cohort, months_since, s.accounts
