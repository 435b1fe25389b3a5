-- Opening, turnover and closing per account and month.
, all_bal AS (SELECT on_date, account_rk, balance_out, balance_out_rub FROM seed UNION ALL
              SELECT on_date, account_rk, balance_out, balance_out_rub FROM balance_range),
present AS (SELECT DISTINCT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS month_start FROM balance_range),
mt AS (SELECT account_rk, CAST(date_trunc('month', on_date) AS DATE) AS month_start,
              sum(debet_amount) AS debet, sum(debet_amount_rub) AS debet_rub,
              sum(credit_amount) AS credit, sum(credit_amount_rub) AS credit_rub
       FROM turnover WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' GROUP BY 1, 2)
SELECT p.month_start, p.account_rk, o.balance_out AS opening, o.balance_out_rub AS opening_rub,
       CAST(coalesce(t.debet, 0) AS DECIMAL(23,8)) AS debet, CAST(coalesce(t.debet_rub, 0) AS DECIMAL(23,8)) AS debet_rub,
       CAST(coalesce(t.credit, 0) AS DECIMAL(23,8)) AS credit, CAST(coalesce(t.credit_rub, 0) AS DECIMAL(23,8)) AS credit_rub,
       c.balance_out AS closing, c.balance_out_rub AS closing_rub
FROM present p
LEFT JOIN all_bal o ON o.account_rk = p.account_rk AND o.on_date = p.month_start - 1
LEFT JOIN mt t ON t.account_rk = p.account_rk AND t.month_start = p.month_start
LEFT JOIN all_bal c ON c.account_rk = p.account_rk AND c.on_date = CAST(last_day(p.month_start) AS DATE)
