-- uses: silver_clients, silver_accounts, silver_transactions
SELECT tx_id, account_id, client_id, amount, t.status, ts, if(client_id IS NULL, 'no_account', 'no_client') AS reason
FROM silver_transactions t LEFT JOIN silver_accounts USING (account_id) ANTI JOIN silver_clients USING (client_id)
