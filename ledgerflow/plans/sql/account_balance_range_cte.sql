-- Daily balances 2018-01-01..2019-12-31; a segment restarts after a missing day or a NULL sign.
, spine AS (
  SELECT account_rk, char_type,
         CAST(unnest(generate_series(CAST(greatest(data_actual_date, DATE '2018-01-01') AS TIMESTAMP),
                                     CAST(least(data_actual_end_date, DATE '2019-12-31') AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS on_date
  FROM account
  WHERE data_actual_date <= DATE '2019-12-31' AND data_actual_end_date >= DATE '2018-01-01'
    AND data_actual_end_date >= data_actual_date),
bal_days AS (
  SELECT s.account_rk, s.on_date,
         CASE WHEN s.char_type = 'А' THEN 1 WHEN s.char_type = 'П' THEN -1 END AS sign,
         t.debet_amount, t.credit_amount, t.debet_amount_rub, t.credit_amount_rub,
         CASE WHEN s.on_date = DATE '2018-01-01' THEN coalesce(sd.balance_out, 0) ELSE 0 END AS base_native,
         CASE WHEN s.on_date = DATE '2018-01-01' THEN coalesce(sd.balance_out_rub, 0) ELSE 0 END AS base_rub
  FROM spine s
  LEFT JOIN turnover t ON t.account_rk = s.account_rk AND t.on_date = s.on_date
  LEFT JOIN seed sd ON sd.account_rk = s.account_rk),
bal_flags AS (
  SELECT *,
         CASE WHEN lag(on_date) OVER w IS NULL OR lag(on_date) OVER w <> on_date - 1 OR lag(sign) OVER w IS NULL
              THEN 1 ELSE 0 END AS seg_start
  FROM bal_days WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)),
bal_segs AS (
  SELECT *, sum(seg_start) OVER (PARTITION BY account_rk ORDER BY on_date ROWS UNBOUNDED PRECEDING) AS seg
  FROM bal_flags),
balance_range AS (
  SELECT on_date, account_rk,
         CASE WHEN sign IS NOT NULL THEN CAST(first_value(base_native) OVER s2
              + sum(sign * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0))) OVER s2 AS DECIMAL(23,8)) END
           AS balance_out,
         CASE WHEN sign IS NOT NULL THEN CAST(first_value(base_rub) OVER s2
              + sum(sign * (coalesce(debet_amount_rub, 0) - coalesce(credit_amount_rub, 0))) OVER s2 AS DECIMAL(23,8)) END
           AS balance_out_rub
  FROM bal_segs
  WINDOW s2 AS (PARTITION BY account_rk, seg ORDER BY on_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
