-- Monthly control totals of the postings.
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month_start, count(*) AS postings,
       CAST(coalesce(sum(credit_amount), 0) AS DECIMAL(38,8)) AS credit_total,
       CAST(coalesce(sum(debet_amount), 0) AS DECIMAL(38,8)) AS debet_total,
       CAST(coalesce(sum(debet_amount), 0) - coalesce(sum(credit_amount), 0) AS DECIMAL(38,8)) AS difference,
       count(*) FILTER (WHERE credit_amount IS NULL) + count(*) FILTER (WHERE debet_amount IS NULL) AS null_legs
FROM posting GROUP BY 1
