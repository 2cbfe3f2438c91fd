-- uses: valid_transactions
SELECT * EXCLUDE (raw_ts) FROM valid_transactions
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY account_id, amount, tx_type, merchant, status, ts) = 1
