-- Exact nearest-rank percentiles of credit amounts per month.
, v AS (SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month_start, credit_amount FROM posting),
ranked AS (SELECT month_start, credit_amount,
                  row_number() OVER (PARTITION BY month_start ORDER BY credit_amount) AS k,
                  count(credit_amount) OVER (PARTITION BY month_start) AS n
           FROM v WHERE credit_amount IS NOT NULL),
months AS (SELECT month_start, count(credit_amount) AS n FROM v GROUP BY 1)
SELECT m.month_start, m.n, min(r.credit_amount) AS min_amount,
       min(r.credit_amount) FILTER (WHERE r.k = ceil(0.5 * r.n)) AS p50,
       min(r.credit_amount) FILTER (WHERE r.k = ceil(0.9 * r.n)) AS p90,
       min(r.credit_amount) FILTER (WHERE r.k = ceil(0.99 * r.n)) AS p99,
       max(r.credit_amount) AS max_amount
FROM months m LEFT JOIN ranked r ON r.month_start = m.month_start GROUP BY m.month_start, m.n
