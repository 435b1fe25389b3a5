-- Legs on accounts the account table has never heard of.
, sides AS (
  SELECT credit_account_rk AS account_rk, oper_date, 'credit' AS side, credit_amount AS amount FROM posting
  UNION ALL
  SELECT debet_account_rk, oper_date, 'debet', debet_amount FROM posting)
SELECT account_rk,
       count(*) FILTER (WHERE side = 'credit') AS credit_postings,
       count(*) FILTER (WHERE side = 'debet') AS debet_postings,
       CAST(coalesce(sum(amount) FILTER (WHERE side = 'credit'), 0) AS DECIMAL(38,8)) AS credit_total,
       CAST(coalesce(sum(amount) FILTER (WHERE side = 'debet'), 0) AS DECIMAL(38,8)) AS debet_total,
       min(oper_date) AS first_date, max(oper_date) AS last_date
FROM sides WHERE account_rk NOT IN (SELECT account_rk FROM md_account_d)
GROUP BY account_rk
