-- Accounts in force every day of a month with no posting in it.
, months AS (
  SELECT CAST(m AS DATE) AS month_start, CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2019-12-01', INTERVAL 1 MONTH)) AS m)),
days AS (
  SELECT DISTINCT account_rk,
         CAST(unnest(generate_series(CAST(greatest(data_actual_date, DATE '2018-01-01') AS TIMESTAMP),
                                     CAST(least(data_actual_end_date, DATE '2019-12-31') AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM account WHERE data_actual_date <= DATE '2019-12-31' AND data_actual_end_date >= DATE '2018-01-01'
    AND data_actual_end_date >= data_actual_date),
whole AS (
  SELECT m.month_start, d.account_rk FROM months m JOIN days d ON d.d BETWEEN m.month_start AND m.month_end
  GROUP BY 1, 2, m.month_end HAVING count(*) = datediff('day', m.month_start, m.month_end) + 1),
active AS (SELECT credit_account_rk AS account_rk, oper_date FROM posting
           UNION ALL SELECT debet_account_rk, oper_date FROM posting)
SELECT w.month_start, w.account_rk,
       (SELECT max(oper_date) FROM active x WHERE x.account_rk = w.account_rk AND x.oper_date < w.month_start)
         AS last_posting_date
FROM whole w
WHERE NOT EXISTS (SELECT 1 FROM active x WHERE x.account_rk = w.account_rk
                  AND x.oper_date BETWEEN w.month_start AND CAST(last_day(w.month_start) AS DATE))
