-- uses: silver_accounts, silver_transactions
SELECT account_id, client_id, acc_type, balance, last_ts, (DATE '2024-04-01' - last_ts::DATE)::INT AS idle_days
FROM silver_accounts
LEFT JOIN (
    SELECT account_id, max(ts) AS last_ts FROM silver_transactions
    WHERE status = 'completed' AND ts < TIMESTAMP '2024-04-01'
    GROUP BY account_id
) USING (account_id)
WHERE status = 'active' AND (last_ts IS NULL OR last_ts < TIMESTAMP '2024-02-01')
