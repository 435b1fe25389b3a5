-- Identical raw posting rows occurring more than once.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS occurrences
FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1
