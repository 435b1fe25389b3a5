-- Documented Form 101 for every month of 2018-2019.
, months AS (
  SELECT CAST(m AS DATE) AS from_date, CAST(last_day(m) AS DATE) AS to_date
  FROM (SELECT unnest(generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2019-12-01', INTERVAL 1 MONTH)) AS m)),
all_bal AS (SELECT on_date, account_rk, balance_out_rub FROM seed UNION ALL
            SELECT on_date, account_rk, balance_out_rub FROM balance_range),
m_acc AS (
  SELECT m.from_date, m.to_date, a.account_rk, arg_max(a.account_number, a.data_actual_date) AS account_number,
         arg_max(a.char_type, a.data_actual_date) AS characteristic,
         arg_max(a.currency_code, a.data_actual_date) AS currency_code
  FROM months m JOIN account a ON a.data_actual_date <= m.to_date AND a.data_actual_end_date >= m.from_date
  GROUP BY 1, 2, 3),
m_led AS (
  SELECT m.from_date, CAST(l.ledger_account AS VARCHAR) AS ledger_account, arg_max(l.chapter, l.start_date) AS chapter
  FROM months m JOIN ledger l ON l.start_date <= m.to_date AND (l.end_date IS NULL OR l.end_date >= m.from_date)
  GROUP BY 1, 2),
m_turn AS (
  SELECT m.from_date, t.account_rk, sum(t.debet_amount_rub) AS deb, sum(t.credit_amount_rub) AS cre
  FROM months m JOIN turnover t ON t.on_date BETWEEN m.from_date AND m.to_date GROUP BY 1, 2),
m_rows AS (
  SELECT a.from_date, a.to_date, l.chapter, substr(a.account_number, 1, 5) AS ledger_account, a.characteristic,
         a.currency_code IN ('643', '810') AS rouble,
         coalesce(bi.balance_out_rub, 0) AS bal_in, coalesce(t.deb, 0) AS deb, coalesce(t.cre, 0) AS cre,
         coalesce(bo.balance_out_rub, 0) AS bal_out
  FROM m_acc a
  JOIN m_led l ON l.from_date = a.from_date AND l.ledger_account = substr(a.account_number, 1, 5)
  LEFT JOIN all_bal bi ON bi.account_rk = a.account_rk AND bi.on_date = a.from_date - 1
  LEFT JOIN all_bal bo ON bo.account_rk = a.account_rk AND bo.on_date = a.to_date
  LEFT JOIN m_turn t ON t.account_rk = a.account_rk AND t.from_date = a.from_date)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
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
FROM m_rows GROUP BY 1, 2, 3, 4, 5
