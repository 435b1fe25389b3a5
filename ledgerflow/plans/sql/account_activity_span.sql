-- First and last posting day, active days and legs per side, per account.
, sides AS (
  SELECT credit_account_rk AS account_rk, oper_date, 1 AS c, 0 AS d FROM posting
  UNION ALL
  SELECT debet_account_rk, oper_date, 0, 1 FROM posting)
SELECT account_rk, min(oper_date) AS first_date, max(oper_date) AS last_date,
       CAST(count(DISTINCT oper_date) AS INTEGER) AS active_days, sum(c) AS credit_legs, sum(d) AS debet_legs
FROM sides GROUP BY account_rk
