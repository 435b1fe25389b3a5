-- Runs of consecutive negative closing balances per account.
, neg AS (SELECT account_rk, on_date, balance_out FROM balance_range WHERE balance_out < 0),
grp AS (SELECT *, on_date - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS INTEGER) AS g FROM neg)
SELECT account_rk, min(on_date) AS run_start, max(on_date) AS run_end, CAST(count(*) AS INTEGER) AS days,
       min(balance_out) AS min_balance
FROM grp GROUP BY account_rk, g
