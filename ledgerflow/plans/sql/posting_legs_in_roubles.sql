-- Every posting leg valued in roubles at the rate of its account's currency that day.
, sides AS (
  SELECT oper_date, 'credit' AS side, credit_account_rk AS account_rk, credit_amount AS amount FROM posting
  UNION ALL
  SELECT oper_date, 'debet', debet_account_rk, debet_amount FROM posting),
looked AS (
  SELECT s.*, a.currency_code, coalesce(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS rate
  FROM sides s
  LEFT JOIN account a ON a.account_rk = s.account_rk AND a.data_actual_date <= s.oper_date AND a.data_actual_end_date >= s.oper_date
  LEFT JOIN rate r ON r.currency_rk = a.currency_rk AND r.data_actual_date <= s.oper_date
                  AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= s.oper_date))
SELECT oper_date, side, account_rk, amount, currency_code, rate, CAST(amount * rate AS DECIMAL(23,8)) AS amount_rub
FROM looked
