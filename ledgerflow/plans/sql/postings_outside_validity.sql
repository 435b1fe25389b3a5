-- Legs on known accounts dated outside every version of the account.
, sides AS (
  SELECT credit_account_rk AS account_rk, oper_date, 'credit' AS side, credit_amount AS amount FROM posting
  UNION ALL
  SELECT debet_account_rk, oper_date, 'debet', debet_amount FROM posting)
SELECT account_rk, side, count(*) AS legs, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,8)) AS amount_total,
       min(oper_date) AS first_date, max(oper_date) AS last_date
FROM sides s
WHERE account_rk IN (SELECT account_rk FROM account)
  AND NOT EXISTS (SELECT 1 FROM account a WHERE a.account_rk = s.account_rk AND a.data_actual_date <= s.oper_date
                  AND a.data_actual_end_date >= s.oper_date)
GROUP BY account_rk, side
