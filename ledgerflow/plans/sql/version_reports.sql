-- Turnover per month and currency code of the version in force.
, tv AS (
  SELECT t.*, a.currency_code FROM turnover t
  LEFT JOIN account a ON a.account_rk = t.account_rk AND a.data_actual_date <= t.on_date AND a.data_actual_end_date >= t.on_date)
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, currency_code,
       CAST(sum(debet_amount) AS DECIMAL(38,8)) AS debet, CAST(sum(credit_amount) AS DECIMAL(38,8)) AS credit,
       CAST(sum(debet_amount_rub) AS DECIMAL(38,8)) AS debet_rub, CAST(sum(credit_amount_rub) AS DECIMAL(38,8)) AS credit_rub,
       count(DISTINCT account_rk) AS accounts
FROM tv GROUP BY 1, 2
