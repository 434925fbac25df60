SELECT DISTINCT r.foracid, r.tran_id, r.tran_date, r.part_tran_srl_num, r.chrg_tran_id,
       r.coll_date, r.coll_flg
FROM levy_register r
WHERE r.coll_flg = 'Y' AND CAST(r.coll_date AS DATE) = DATE '$start_date'
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.tran_id = r.chrg_tran_id)
