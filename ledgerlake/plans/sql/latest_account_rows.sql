SELECT * FROM (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(open_date, '^\s*(?:0000.*|(\d{4}-\d\d-\d\d))\s*$', 1) AS DATE) AS open_date
    )
    FROM account_updates
    WHERE account_id IS NOT NULL AND client_id IS NOT NULL AND isfinite(balance) AND balance >= 0
)
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY extract_date DESC, client_id, acc_type, balance, open_date, status
) = 1
