-- Daily balances with the version in force that day.
, bv AS (
  SELECT b.*, a.account_number, a.char_type, a.currency_rk, a.currency_code FROM balance_range b
  JOIN account a ON a.account_rk = b.account_rk AND a.data_actual_date <= b.on_date AND a.data_actual_end_date >= b.on_date)
