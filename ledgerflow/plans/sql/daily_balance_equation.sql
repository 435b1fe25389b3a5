-- Per day, active against passive rouble balances, and what changed their difference.
, held AS (SELECT * FROM bv WHERE balance_out_rub IS NOT NULL AND char_type IN ('А', 'П')),
sides AS (SELECT on_date, coalesce(sum(balance_out_rub) FILTER (WHERE char_type = 'А'), 0) AS active,
                 coalesce(sum(balance_out_rub) FILTER (WHERE char_type = 'П'), 0) AS passive, count(*) AS accounts
          FROM held GROUP BY on_date),
moved AS (SELECT t.on_date, sum(t.debet_amount_rub - t.credit_amount_rub) AS net,
                 coalesce(sum(t.credit_amount_rub - t.debet_amount_rub) FILTER (WHERE h.account_rk IS NULL), 0) AS unbooked
          FROM turnover t LEFT JOIN held h ON h.account_rk = t.account_rk AND h.on_date = t.on_date
          WHERE t.on_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' GROUP BY t.on_date),
days AS (SELECT on_date, coalesce(active, 0) AS active, coalesce(passive, 0) AS passive, coalesce(accounts, 0) AS accounts,
                coalesce(net, 0) AS net, coalesce(unbooked, 0) AS unbooked
         FROM sides FULL JOIN moved USING (on_date)),
changes AS (SELECT *, active - passive - coalesce(lag(active - passive) OVER (ORDER BY on_date), 0) AS change FROM days)
SELECT on_date, CAST(active AS DECIMAL(23,8)) AS active_rub, CAST(passive AS DECIMAL(23,8)) AS passive_rub, accounts,
       CAST(active - passive AS DECIMAL(23,8)) AS difference, CAST(change AS DECIMAL(23,8)) AS change,
       CAST(net AS DECIMAL(23,8)) AS from_postings, CAST(unbooked AS DECIMAL(23,8)) AS from_unbooked,
       CAST(change - net - unbooked AS DECIMAL(23,8)) AS from_restarts
FROM changes
