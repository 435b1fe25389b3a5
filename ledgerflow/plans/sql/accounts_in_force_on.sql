-- Versions in force on 2018-06-30.
SELECT account_rk, data_actual_date, data_actual_end_date, account_number, char_type, currency_rk, currency_code
FROM account WHERE data_actual_date <= DATE '2018-06-30' AND data_actual_end_date >= DATE '2018-06-30'
