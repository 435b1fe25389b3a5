-- Runs of days without a rate for currencies of non-rouble accounts.
, cur AS (SELECT DISTINCT currency_rk FROM account WHERE currency_code NOT IN ('643', '810')),
grid AS (SELECT currency_rk, CAST(unnest(generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY)) AS DATE) AS on_date FROM cur),
missing AS (
  SELECT g.currency_rk, g.on_date FROM grid g
  WHERE NOT EXISTS (SELECT 1 FROM rate r WHERE r.currency_rk = g.currency_rk AND r.data_actual_date <= g.on_date
                    AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= g.on_date))),
grp AS (SELECT *, on_date - CAST(row_number() OVER (PARTITION BY currency_rk ORDER BY on_date) AS INTEGER) AS g FROM missing)
SELECT currency_rk, min(on_date) AS gap_start, max(on_date) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM grp GROUP BY currency_rk, g
