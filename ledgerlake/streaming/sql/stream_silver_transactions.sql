-- uses: distinct_events
SELECT * FROM distinct_events
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY account_id, amount, tx_type, merchant, status, ts) = 1
