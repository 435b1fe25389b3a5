-- Monthly rouble turnover per ledger account of the version in force.
, tv AS (
  SELECT t.*, substr(a.account_number, 1, 5) AS ledger_account FROM turnover t
  LEFT JOIN account a ON a.account_rk = t.account_rk AND a.data_actual_date <= t.on_date AND a.data_actual_end_date >= t.on_date)
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, ledger_account,
       CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) AS debet_rub, CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) AS credit_rub,
       count(*) AS account_days
FROM tv GROUP BY 1, 2
