SELECT 'account_master' AS table_name, COALESCE(acid, '') AS key_value,
       COUNT(*) AS row_count, COUNT(DISTINCT (acid, foracid, acct_name, schm_type, cif_id)) AS distinct_rows
FROM account_master GROUP BY acid HAVING COUNT(*) >= 2
UNION ALL
SELECT 'account_dim', COALESCE(country, '') || '|' || COALESCE(le_book, '') || '|' || COALESCE(account_no, ''),
       COUNT(*), COUNT(DISTINCT (account_no, internal_acid, customer_id, account_name, account_type,
                                 currency, vision_ouc, country, le_book))
FROM account_dim GROUP BY country, le_book, account_no HAVING COUNT(*) >= 2
UNION ALL
SELECT 'branch_state', COALESCE(sol_id, ''), COUNT(*), COUNT(DISTINCT (sol_id, state))
FROM branch_state GROUP BY sol_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'customer_master', COALESCE(bank_id, '') || '|' || COALESCE(orgkey, ''), COUNT(*),
       COUNT(DISTINCT (orgkey, bank_id, corp_id))
FROM customer_master GROUP BY bank_id, orgkey HAVING COUNT(*) >= 2
