-- The hundred accounts taking part in the most posting rows.
, part AS (
  SELECT credit_account_rk AS account_rk, 1 AS c, CASE WHEN debet_account_rk = credit_account_rk THEN 1 ELSE 0 END AS d FROM posting
  UNION ALL
  SELECT debet_account_rk, 0, 1 FROM posting WHERE debet_account_rk <> credit_account_rk),
per AS (SELECT account_rk, count(*) AS postings, sum(c) AS credit_legs, sum(d) AS debet_legs FROM part GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, account_rk) AS INTEGER) AS rank, account_rk, postings,
       credit_legs, debet_legs, CAST(postings AS DOUBLE) / (SELECT count(*) FROM posting) AS share
FROM per ORDER BY postings DESC, account_rk LIMIT 100
