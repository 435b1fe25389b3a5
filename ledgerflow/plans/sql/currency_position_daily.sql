SELECT on_date, currency_code, count(*) AS accounts, CAST(sum(balance_out) AS DECIMAL(23,8)) AS balance_total,
       CAST(sum(balance_out_rub) AS DECIMAL(23,8)) AS balance_total_rub
FROM bv GROUP BY 1, 2
