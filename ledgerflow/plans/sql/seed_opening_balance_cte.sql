-- The 2017-12-31 snapshot valued at its own currency's rate of that day.
, seed AS (
  SELECT b.on_date, b.account_rk, b.balance_out,
         CAST(b.balance_out * coalesce(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS balance_out_rub
  FROM balance b
  LEFT JOIN rate r ON r.currency_rk = b.currency_rk AND r.data_actual_date <= b.on_date
                  AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= b.on_date)
  WHERE b.on_date = DATE '2017-12-31')
