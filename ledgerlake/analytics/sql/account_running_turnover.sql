-- uses: silver_transactions
SELECT tx_id, account_id, ts, amount, row_number() OVER timeline AS seq_no,
       round(sum(amount::VARCHAR::DECIMAL(38, 12)) OVER timeline, 2)::DOUBLE AS running_turnover,
       (epoch_us(ts) - epoch_us(lag(ts) OVER timeline)) / 1e6 AS gap_seconds
FROM silver_transactions
WHERE status = 'completed' AND ts IS NOT NULL
WINDOW timeline AS (PARTITION BY account_id ORDER BY ts, tx_id)
