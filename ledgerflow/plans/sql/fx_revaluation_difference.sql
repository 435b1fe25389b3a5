, fx AS (
  SELECT b.on_date, b.account_rk, b.currency_code, b.balance_out, r.reduced_cource AS rate,
         CAST(b.balance_out * r.reduced_cource AS DECIMAL(23,8)) AS revalued_rub, b.balance_out_rub AS carried_rub
  FROM bv b JOIN rate r ON r.currency_rk = b.currency_rk AND r.data_actual_date <= b.on_date
                       AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= b.on_date)
  WHERE b.on_date = CAST(last_day(b.on_date) AS DATE) AND b.balance_out IS NOT NULL
    AND b.currency_code NOT IN ('643', '810'))
SELECT *, CAST(revalued_rub - carried_rub AS DECIMAL(23,8)) AS difference FROM fx
