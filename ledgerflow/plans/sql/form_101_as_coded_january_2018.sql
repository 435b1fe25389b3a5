-- As-coded Form 101 for 2018-02-01: the original joins with their multiplicities.
, f_rows AS (
  SELECT l.chapter, substr(a.account_number, 1, 5) AS ledger_account, a.char_type AS characteristic,
         s.balance_out_rub AS in_rub, s.balance_out AS in_val,
         t.debet_amount, t.debet_amount_rub, t.credit_amount, t.credit_amount_rub,
         c.balance_out AS out_val, c.balance_out_rub AS out_rub
  FROM seed s
  JOIN account a ON a.account_rk = s.account_rk
  JOIN ledger l ON CAST(l.ledger_account AS VARCHAR) = substr(a.account_number, 1, 5)
  JOIN turnover t ON t.account_rk = s.account_rk
  LEFT JOIN balance_range c ON c.account_rk = s.account_rk AND c.on_date = DATE '2018-01-31')
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, chapter, ledger_account, characteristic,
  CAST(sum(in_rub) AS DECIMAL(23,8)) AS balance_in_rub, CAST(sum(in_val) AS DECIMAL(23,8)) AS balance_in_val,
  CAST(sum(in_val + in_rub) AS DECIMAL(23,8)) AS balance_in_total,
  CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) AS turn_deb_rub, CAST(sum(debet_amount) AS DECIMAL(23,8)) AS turn_deb_val,
  CAST(sum(debet_amount + debet_amount_rub) AS DECIMAL(23,8)) AS turn_deb_total,
  CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) AS turn_cre_rub, CAST(sum(credit_amount) AS DECIMAL(23,8)) AS turn_cre_val,
  CAST(sum(credit_amount + credit_amount_rub) AS DECIMAL(23,8)) AS turn_cre_total,
  CAST(sum(out_rub) AS DECIMAL(23,8)) AS balance_out_rub, CAST(sum(out_val) AS DECIMAL(23,8)) AS balance_out_val,
  CAST(sum(out_val + out_rub) AS DECIMAL(23,8)) AS balance_out_total
FROM f_rows GROUP BY chapter, ledger_account, characteristic
