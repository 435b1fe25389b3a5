-- Postings and amounts per month and (debit, credit) account pair.
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month_start, debet_account_rk, credit_account_rk,
       count(*) AS postings,
       CAST(coalesce(sum(credit_amount), 0) AS DECIMAL(38,8)) AS credit_total,
       CAST(coalesce(sum(debet_amount), 0) AS DECIMAL(38,8)) AS debet_total
FROM posting GROUP BY 1, 2, 3
