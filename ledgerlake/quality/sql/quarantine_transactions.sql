-- uses: valid_transactions
SELECT *, CASE WHEN tx_id IS NULL THEN 'no_tx_id'
               WHEN account_id IS NULL THEN 'no_account_id'
               WHEN amount IS NULL OR NOT isfinite(amount) OR amount <= 0 THEN 'bad_amount' END AS reason
FROM tx_events
WHERE reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (ts), 'duplicate'
FROM valid_transactions
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY account_id, amount, tx_type, merchant, status, ts, raw_ts) > 1
