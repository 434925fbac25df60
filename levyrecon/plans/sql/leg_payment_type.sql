SELECT DISTINCT bank_id, tran_date, tran_id, part_tran_srl_num,
       CAST(CASE WHEN pstd_user_id = 'CDCI'
                  AND (UPPER(tran_particular) LIKE 'WEB%' OR UPPER(tran_particular) LIKE 'POS%') THEN 1
                 WHEN pstd_user_id = 'CDCI' THEN 3 ELSE 2 END AS INTEGER) AS payment_type
FROM ledger
WHERE part_tran_type = 'C'
