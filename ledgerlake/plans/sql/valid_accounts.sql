SELECT account_id, client_id, acc_type, balance,
       TRY_CAST(regexp_extract(open_date, '^\s*(?:0000.*|(\d{4}-\d\d-\d\d))\s*$', 1) AS DATE) AS open_date, status
FROM account_extract
WHERE account_id IS NOT NULL AND client_id IS NOT NULL AND isfinite(balance) AND balance >= 0
