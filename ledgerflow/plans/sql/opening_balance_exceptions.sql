-- Opening-balance rows that cannot seed cleanly, one row per reason.
, acc_cur AS (
  SELECT account_rk,
         coalesce(max_by(currency_rk, data_actual_date) FILTER (WHERE data_actual_date <= DATE '2018-01-01'
                                                                AND data_actual_end_date >= DATE '2018-01-01'),
                  min_by(currency_rk, data_actual_date)) AS account_currency_rk
  FROM account GROUP BY account_rk),
b AS (SELECT b.*, a.account_currency_rk, a.account_rk IS NOT NULL AS known
      FROM balance b LEFT JOIN acc_cur a ON a.account_rk = b.account_rk),
reasons AS (
  SELECT *, 'unknown_account' AS reason FROM b WHERE NOT known
  UNION ALL SELECT *, 'null_balance' FROM b WHERE balance_out IS NULL
  UNION ALL SELECT *, 'null_currency' FROM b WHERE currency_rk IS NULL
  UNION ALL SELECT *, 'other_date' FROM b WHERE on_date <> DATE '2017-12-31'
  UNION ALL SELECT *, 'currency_mismatch' FROM b
            WHERE currency_rk IS NOT NULL AND account_currency_rk IS NOT NULL AND currency_rk <> account_currency_rk)
SELECT on_date, account_rk, reason, currency_rk, account_currency_rk, balance_out FROM reasons
