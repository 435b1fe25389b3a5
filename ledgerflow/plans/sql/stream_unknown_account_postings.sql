-- Postings naming an account the account table does not know.
, known AS (SELECT DISTINCT account_rk FROM md_account_d)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       CASE WHEN c.account_rk IS NULL AND d.account_rk IS NULL THEN 'both'
            WHEN c.account_rk IS NULL THEN 'credit' ELSE 'debet' END AS unknown_side
FROM posting p LEFT JOIN known c ON c.account_rk = p.credit_account_rk
               LEFT JOIN known d ON d.account_rk = p.debet_account_rk
WHERE c.account_rk IS NULL OR d.account_rk IS NULL
