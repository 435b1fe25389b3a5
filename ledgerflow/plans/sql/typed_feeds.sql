-- The feeds as their loaders store them: typed, first row per key in table order.
WITH
posting AS (
  SELECT CAST(strptime(oper_date, '%d-%m-%Y') AS DATE) AS oper_date, credit_account_rk, debet_account_rk,
         CAST(credit_amount AS DECIMAL(23,8)) AS credit_amount, CAST(debet_amount AS DECIMAL(23,8)) AS debet_amount
  FROM ft_posting_f),
account_raw AS (
  SELECT CAST(data_actual_date AS DATE) AS data_actual_date, CAST(data_actual_end_date AS DATE) AS data_actual_end_date,
         account_rk, account_number, char_type, currency_rk, currency_code, row_number() OVER () AS pos
  FROM md_account_d),
account AS (
  SELECT * EXCLUDE (pos) FROM account_raw
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY pos) = 1),
rate_raw AS (
  SELECT CAST(strptime(data_actual_date, '%d.%m.%Y') AS DATE) AS data_actual_date,
         CAST(strptime(data_actual_end_date, '%d.%m.%Y') AS DATE) AS data_actual_end_date,
         currency_rk, CAST(reduced_cource AS DECIMAL(14,8)) AS reduced_cource, code_iso_num,
         row_number() OVER () AS pos
  FROM md_exchange_rate_d),
rate AS (
  SELECT * EXCLUDE (pos) FROM rate_raw
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY pos) = 1),
balance_raw AS (
  SELECT CAST(strptime(on_date, '%d.%m.%Y') AS DATE) AS on_date, account_rk, currency_rk,
         CAST(balance_out AS DECIMAL(23,8)) AS balance_out, row_number() OVER () AS pos
  FROM ft_balance_f),
balance AS (
  SELECT * EXCLUDE (pos) FROM balance_raw
  QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY pos) = 1),
ledger AS (
  SELECT chapter, ledger_account, CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date
  FROM md_ledger_account_s),
currency_raw AS (
  SELECT currency_rk, CAST(strptime(data_actual_date, '%d.%m.%Y') AS DATE) AS data_actual_date,
         CAST(strptime(data_actual_end_date, '%d.%m.%Y') AS DATE) AS data_actual_end_date,
         currency_code, code_iso_char, row_number() OVER () AS pos
  FROM md_currency_d),
currency AS (
  SELECT * EXCLUDE (pos) FROM currency_raw
  QUALIFY row_number() OVER (PARTITION BY currency_rk, data_actual_date ORDER BY pos) = 1)
