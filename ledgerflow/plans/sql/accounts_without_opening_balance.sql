-- Accounts in force on 2018-01-01 with no seed-day balance row.
SELECT account_rk, account_number, char_type, currency_code
FROM account WHERE data_actual_date <= DATE '2018-01-01' AND data_actual_end_date >= DATE '2018-01-01'
  AND account_rk NOT IN (SELECT account_rk FROM balance WHERE on_date = DATE '2017-12-31')
