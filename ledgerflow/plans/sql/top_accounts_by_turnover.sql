-- Twenty accounts with the largest monthly rouble turnover.
, per AS (
  SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, account_rk,
         CAST(sum(credit_amount_rub + debet_amount_rub) AS DECIMAL(38,8)) AS turnover_rub
  FROM turnover GROUP BY 1, 2)
SELECT month_start, CAST(rank AS INTEGER) AS rank, account_rk, turnover_rub FROM (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY turnover_rub DESC, account_rk) AS rank FROM per)
WHERE rank <= 20
