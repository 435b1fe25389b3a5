-- Postings whose legs differ or miss an amount.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       CAST(debet_amount - credit_amount AS DECIMAL(24,8)) AS gap
FROM posting WHERE credit_amount IS NULL OR debet_amount IS NULL OR credit_amount <> debet_amount
