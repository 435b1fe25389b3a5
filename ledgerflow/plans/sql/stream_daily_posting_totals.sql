-- Per posting day: rows, leg totals, rows with a missing amount and rows with unequal legs.
SELECT oper_date, count(*) AS postings,
       CAST(coalesce(sum(credit_amount), 0) AS DECIMAL(38,8)) AS credit_total,
       CAST(coalesce(sum(debet_amount), 0) AS DECIMAL(38,8)) AS debet_total,
       count(*) FILTER (WHERE credit_amount IS NULL OR debet_amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE credit_amount IS NOT NULL AND debet_amount IS NOT NULL AND credit_amount <> debet_amount)
         AS unequal_legs
FROM posting GROUP BY oper_date
