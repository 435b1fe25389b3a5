-- The rate in force for every currency and day of the span.
, cur AS (SELECT DISTINCT currency_rk FROM md_currency_d),
grid AS (SELECT currency_rk, CAST(unnest(generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY)) AS DATE) AS on_date FROM cur)
SELECT g.currency_rk, g.on_date, r.reduced_cource AS rate, r.data_actual_date AS rate_start
FROM grid g LEFT JOIN rate r ON r.currency_rk = g.currency_rk AND r.data_actual_date <= g.on_date
                            AND (r.data_actual_end_date IS NULL OR r.data_actual_end_date >= g.on_date)
