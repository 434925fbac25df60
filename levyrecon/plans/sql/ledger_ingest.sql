SELECT * FROM ledger
WHERE bank_id IS NOT NULL AND tran_date IS NOT NULL AND tran_id IS NOT NULL
  AND part_tran_srl_num IS NOT NULL AND acid IS NOT NULL AND tran_amt IS NOT NULL
  AND part_tran_type IN ('C', 'D')
