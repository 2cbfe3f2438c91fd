SELECT tx_id, account_id, amount, tx_type, merchant, status,
       TRY_CAST(regexp_extract(
           e.ts, '^\s*(?:0000.*|(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?))\s*$', 1
       ) AS TIMESTAMP) AS ts,
       e.ts AS raw_ts
FROM tx_events e
WHERE tx_id IS NOT NULL AND account_id IS NOT NULL AND isfinite(amount) AND amount > 0
