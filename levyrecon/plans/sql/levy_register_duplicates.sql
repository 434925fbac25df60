SELECT foracid, tran_id, tran_date, part_tran_srl_num, chrg_tran_id, coll_date, coll_flg,
       COUNT(*) AS copies
FROM levy_register
GROUP BY ALL
HAVING COUNT(*) >= 2
