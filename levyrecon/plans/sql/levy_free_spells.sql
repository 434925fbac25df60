WITH accounts AS (
    SELECT internal_acid AS acid, account_no FROM account_dim
    WHERE country = 'NG' AND le_book = '01' AND account_type IN ('CAA', 'ODA', 'SBA')
), credits AS (
    SELECT DISTINCT tran_date, tran_id, part_tran_srl_num, account_no, tran_amt
    FROM ledger JOIN accounts USING (acid)
    WHERE bank_id = 'NG' AND part_tran_type = 'C' AND pstd_flg = 'Y' AND del_flg <> 'Y' AND tran_amt >= 10000
), days AS (
    SELECT account_no, tran_date, count(*) AS credits,
           bool_or(EXISTS (
               SELECT 1 FROM levy_register r
               WHERE r.coll_flg = 'Y' AND r.foracid = c.account_no AND r.tran_id = c.tran_id
                 AND CAST(r.tran_date AS DATE) = c.tran_date AND r.part_tran_srl_num = c.part_tran_srl_num
           )) AS levied
    FROM credits c GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_no ORDER BY tran_date)
            - row_number() OVER (PARTITION BY account_no, levied ORDER BY tran_date) AS spell
    FROM days
)
SELECT account_no, min(tran_date) AS first_date, max(tran_date) AS last_date, count(*) AS credit_days,
       CAST(sum(credits) AS BIGINT) AS credits, CAST(sum(credits) * 50 AS BIGINT) AS levy_missed
FROM numbered WHERE NOT levied GROUP BY account_no, spell
