-- uses: silver_transactions
SELECT tx_id, account_id, ts, count(*) OVER span AS count_24h,
       round(sum(amount::VARCHAR::DECIMAL(38, 12)) OVER span, 2)::DOUBLE AS amount_24h
FROM silver_transactions
WHERE ts IS NOT NULL
WINDOW span AS (PARTITION BY account_id ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
