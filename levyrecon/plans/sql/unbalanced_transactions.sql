WITH legs AS (
    SELECT DISTINCT bank_id, tran_date, tran_id, part_tran_srl_num, part_tran_type, tran_amt
    FROM ledger
    WHERE pstd_flg = 'Y' AND del_flg IS DISTINCT FROM 'Y'
), totals AS (
    SELECT bank_id, tran_date, tran_id, count(*) AS legs,
           CAST(coalesce(sum(tran_amt) FILTER (part_tran_type = 'D'), 0) AS DECIMAL(28,2)) AS debits,
           CAST(coalesce(sum(tran_amt) FILTER (part_tran_type = 'C'), 0) AS DECIMAL(28,2)) AS credits
    FROM legs GROUP BY ALL
)
SELECT *, CAST(debits - credits AS DECIMAL(28,2)) AS difference FROM totals WHERE debits <> credits
