-- uses: silver_transactions
SELECT tx_id, lag(tx_id) OVER timeline AS previous_tx_id, account_id, merchant, amount, ts,
       (epoch_us(ts) - epoch_us(lag(ts) OVER timeline)) / 1e6 AS gap_seconds
FROM silver_transactions
WHERE status = 'completed' AND tx_type = 'purchase' AND merchant IS NOT NULL AND ts IS NOT NULL
WINDOW timeline AS (PARTITION BY account_id, merchant, amount ORDER BY ts, tx_id)
QUALIFY gap_seconds <= 60
