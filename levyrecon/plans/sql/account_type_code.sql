SELECT country, le_book, account_no,
       CAST(CASE WHEN currency <> 'NGN' THEN 3
                 WHEN account_type IN ('CAA', 'ODA') THEN 1
                 WHEN account_type = 'SBA' THEN 2 END AS INTEGER) AS account_type_code
FROM account_dim
