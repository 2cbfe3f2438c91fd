WITH states AS (
    SELECT account_id, client_id, status, extract_date AS valid_from
    FROM (SELECT * FROM account_updates UNION ALL BY NAME SELECT * FROM account_extract)
    WHERE account_id IS NOT NULL AND client_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, extract_date
        ORDER BY (isfinite(balance) AND balance >= 0) IS TRUE DESC, client_id, acc_type, balance,
                 TRY_CAST(regexp_extract(open_date, '^\s*(?:0000.*|(\d{4}-\d\d-\d\d))\s*$', 1) AS DATE), status
    ) = 1
), changes AS (
    SELECT *, md5(concat_ws('||', client_id, status)) AS hash_diff FROM states
    QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
)
SELECT *, coalesce((lead(valid_from) OVER timeline)::VARCHAR, '5999-12-31') AS valid_to,
       lead(valid_from) OVER timeline IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
