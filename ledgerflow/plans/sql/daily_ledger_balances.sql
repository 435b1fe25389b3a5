SELECT on_date, substr(account_number, 1, 5) AS ledger_account, char_type AS characteristic,
       CAST(sum(balance_out_rub) AS DECIMAL(38,8)) AS balance_rub, count(*) AS accounts
FROM bv GROUP BY 1, 2, 3
