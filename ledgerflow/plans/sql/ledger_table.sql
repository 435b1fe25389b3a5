-- The 12-column ledger feed bound by name onto the 28-column chart of accounts.
SELECT chapter, chapter_name, section_number, section_name, subsection_name, ledger1_account, ledger1_account_name,
       ledger_account, ledger_account_name, characteristic,
       CAST(NULL AS INTEGER) AS is_resident, CAST(NULL AS INTEGER) AS is_reserve, CAST(NULL AS INTEGER) AS is_reserved,
       CAST(NULL AS INTEGER) AS is_loan, CAST(NULL AS INTEGER) AS is_reserved_assets, CAST(NULL AS INTEGER) AS is_overdue,
       CAST(NULL AS INTEGER) AS is_interest, CAST(NULL AS VARCHAR) AS pair_account,
       CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date,
       CAST(NULL AS INTEGER) AS is_rub_only, CAST(NULL AS VARCHAR) AS min_term, CAST(NULL AS VARCHAR) AS min_term_measure,
       CAST(NULL AS VARCHAR) AS max_term, CAST(NULL AS VARCHAR) AS max_term_measure,
       CAST(NULL AS VARCHAR) AS ledger_acc_full_name_translit, CAST(NULL AS VARCHAR) AS is_revaluation,
       CAST(NULL AS VARCHAR) AS is_correct
FROM md_ledger_account_s
