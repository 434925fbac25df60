SELECT a.account_no, a.customer_id,
       CASE WHEN LENGTH(a.vision_ouc) >= 7 THEN SUBSTR(a.vision_ouc, 7, 4) END AS branch_code,
       COALESCE(b.state, 'NA') AS state
FROM account_dim a
LEFT JOIN branch_state b
  ON b.sol_id = CASE WHEN LENGTH(a.vision_ouc) >= 7 THEN SUBSTR(a.vision_ouc, 7, 4) END
WHERE a.country = 'NG' AND a.le_book = '01'
