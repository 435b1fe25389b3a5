-- Documented Form 101 for January 2018 (report date 2018-02-01).
, f_acc AS (
  SELECT account_rk, arg_max(account_number, data_actual_date) AS account_number,
         arg_max(char_type, data_actual_date) AS characteristic, arg_max(currency_code, data_actual_date) AS currency_code
  FROM account WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'
  GROUP BY account_rk),
f_led AS (
  SELECT CAST(ledger_account AS VARCHAR) AS ledger_account, arg_max(chapter, start_date) AS chapter
  FROM ledger WHERE start_date <= DATE '2018-01-31' AND (end_date IS NULL OR end_date >= DATE '2018-01-01')
  GROUP BY 1),
f_turn AS (
  SELECT account_rk, sum(debet_amount_rub) AS deb, sum(credit_amount_rub) AS cre
  FROM turnover WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' GROUP BY account_rk),
f_rows AS (
  SELECT l.chapter, substr(a.account_number, 1, 5) AS ledger_account, a.characteristic,
         a.currency_code IN ('643', '810') AS rouble,
         coalesce(si.balance_out_rub, 0) AS bal_in, coalesce(t.deb, 0) AS deb, coalesce(t.cre, 0) AS cre,
         coalesce(bo.balance_out_rub, 0) AS bal_out
  FROM f_acc a
  JOIN f_led l ON l.ledger_account = substr(a.account_number, 1, 5)
  LEFT JOIN seed si ON si.account_rk = a.account_rk
  LEFT JOIN balance_range bo ON bo.account_rk = a.account_rk AND bo.on_date = DATE '2018-01-31'
  LEFT JOIN f_turn t ON t.account_rk = a.account_rk)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, chapter, ledger_account, characteristic,
  CAST(coalesce(sum(bal_in) FILTER (WHERE rouble), 0) AS DECIMAL(23,8)) AS balance_in_rub,
  CAST(coalesce(sum(bal_in) FILTER (WHERE NOT rouble), 0) AS DECIMAL(23,8)) AS balance_in_val,
  CAST(coalesce(sum(bal_in), 0) AS DECIMAL(23,8)) AS balance_in_total,
  CAST(coalesce(sum(deb) FILTER (WHERE rouble), 0) AS DECIMAL(23,8)) AS turn_deb_rub,
  CAST(coalesce(sum(deb) FILTER (WHERE NOT rouble), 0) AS DECIMAL(23,8)) AS turn_deb_val,
  CAST(coalesce(sum(deb), 0) AS DECIMAL(23,8)) AS turn_deb_total,
  CAST(coalesce(sum(cre) FILTER (WHERE rouble), 0) AS DECIMAL(23,8)) AS turn_cre_rub,
  CAST(coalesce(sum(cre) FILTER (WHERE NOT rouble), 0) AS DECIMAL(23,8)) AS turn_cre_val,
  CAST(coalesce(sum(cre), 0) AS DECIMAL(23,8)) AS turn_cre_total,
  CAST(coalesce(sum(bal_out) FILTER (WHERE rouble), 0) AS DECIMAL(23,8)) AS balance_out_rub,
  CAST(coalesce(sum(bal_out) FILTER (WHERE NOT rouble), 0) AS DECIMAL(23,8)) AS balance_out_val,
  CAST(coalesce(sum(bal_out), 0) AS DECIMAL(23,8)) AS balance_out_total
FROM f_rows GROUP BY chapter, ledger_account, characteristic
