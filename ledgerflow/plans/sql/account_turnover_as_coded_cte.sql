-- As-coded daily turnover: a posting matches every version row of its credit or debit account once,
-- and every rate row in force for that version's currency; both amounts go to the account.
, ac_pairs AS (
  SELECT p.oper_date AS on_date, a.account_rk, p.credit_amount, p.debet_amount, a.currency_rk
  FROM posting p JOIN account a ON a.account_rk = p.credit_account_rk OR a.account_rk = p.debet_account_rk),
ac_rated AS (
  SELECT x.*, coalesce(r.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS rate
  FROM ac_pairs x LEFT JOIN rate r ON r.currency_rk = x.currency_rk AND r.data_actual_date <= x.on_date
                                  AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= x.on_date)),
turnover AS (
  SELECT on_date, account_rk,
         CAST(coalesce(sum(credit_amount), 0) AS DECIMAL(23,8)) AS credit_amount,
         CAST(coalesce(sum(credit_amount * rate), 0) AS DECIMAL(23,8)) AS credit_amount_rub,
         CAST(coalesce(sum(debet_amount), 0) AS DECIMAL(23,8)) AS debet_amount,
         CAST(coalesce(sum(debet_amount * rate), 0) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM ac_rated GROUP BY on_date, account_rk)
