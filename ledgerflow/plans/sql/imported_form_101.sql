-- The edited Form 101 parsed into the report copy's types.
SELECT CAST(from_date AS DATE) AS from_date, CAST(to_date AS DATE) AS to_date, chapter, ledger_account, characteristic,
       CAST(balance_in_rub AS DECIMAL(23,8)) AS balance_in_rub, CAST(balance_in_val AS DECIMAL(23,8)) AS balance_in_val,
       CAST(balance_in_total AS DECIMAL(23,8)) AS balance_in_total,
       CAST(turn_deb_rub AS DECIMAL(23,8)) AS turn_deb_rub, CAST(turn_deb_val AS DECIMAL(23,8)) AS turn_deb_val,
       CAST(turn_deb_total AS DECIMAL(23,8)) AS turn_deb_total,
       CAST(turn_cre_rub AS DECIMAL(23,8)) AS turn_cre_rub, CAST(turn_cre_val AS DECIMAL(23,8)) AS turn_cre_val,
       CAST(turn_cre_total AS DECIMAL(23,8)) AS turn_cre_total,
       CAST(balance_out_rub AS DECIMAL(23,8)) AS balance_out_rub, CAST(balance_out_val AS DECIMAL(23,8)) AS balance_out_val,
       CAST(balance_out_total AS DECIMAL(23,8)) AS balance_out_total
FROM f101_edit_feed
