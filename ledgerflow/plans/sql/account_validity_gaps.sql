-- Gaps between consecutive versions of an account.
SELECT account_rk, data_actual_end_date + 1 AS gap_start, next_start - 1 AS gap_end,
       CAST(next_start - data_actual_end_date - 1 AS INTEGER) AS gap_days
FROM (SELECT *, lead(data_actual_date) OVER (PARTITION BY account_rk ORDER BY data_actual_date) AS next_start FROM account)
WHERE next_start > data_actual_end_date + 1
