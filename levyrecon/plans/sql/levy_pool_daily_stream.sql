SELECT l.tran_date, COUNT(*) AS credited_legs,
       CAST(SUM(l.tran_amt) AS DECIMAL(28, 2)) AS credited_amount
FROM ledger l JOIN account_master a ON a.acid = l.acid
WHERE l.part_tran_type = 'C' AND l.pstd_flg = 'Y' AND a.foracid LIKE 'NGN%2508080'
GROUP BY l.tran_date
