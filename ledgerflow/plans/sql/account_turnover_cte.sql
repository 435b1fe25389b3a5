-- Documented daily turnover: each leg to its own account, valued at the rate of the version's currency.
, legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS credit,
         CAST(NULL AS DECIMAL(23,8)) AS debet FROM posting
  UNION ALL
  SELECT oper_date, debet_account_rk, CAST(NULL AS DECIMAL(23,8)), debet_amount FROM posting),
leg_sums AS (
  SELECT on_date, account_rk, CAST(coalesce(sum(credit), 0) AS DECIMAL(23,8)) AS credit_amount,
         CAST(coalesce(sum(debet), 0) AS DECIMAL(23,8)) AS debet_amount
  FROM legs GROUP BY on_date, account_rk),
leg_rates AS (
  SELECT s.*, r.reduced_cource AS rate
  FROM leg_sums s
  LEFT JOIN account a ON a.account_rk = s.account_rk AND a.data_actual_date <= s.on_date AND a.data_actual_end_date >= s.on_date
  LEFT JOIN rate r ON r.currency_rk = a.currency_rk AND r.data_actual_date <= s.on_date
                  AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= s.on_date)),
turnover AS (
  SELECT on_date, account_rk, credit_amount,
         CAST(credit_amount * coalesce(rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS credit_amount_rub,
         debet_amount,
         CAST(debet_amount * coalesce(rate, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM leg_rates)
