SELECT 'MISSING_IN_SNAPSHOT' AS gap, m.acid, m.foracid,
       CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS le_book
FROM account_master m
WHERE NOT EXISTS (SELECT 1 FROM account_dim d WHERE d.internal_acid = m.acid)
UNION ALL
SELECT 'MISSING_IN_CORE', d.internal_acid, d.account_no, d.country, d.le_book
FROM account_dim d
WHERE NOT EXISTS (SELECT 1 FROM account_master m WHERE m.acid = d.internal_acid)
