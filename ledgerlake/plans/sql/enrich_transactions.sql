-- uses: silver_clients, silver_accounts, silver_transactions
SELECT t.*, c.client_id, c.full_name, c.city, c.segment
FROM silver_transactions t
JOIN silver_accounts a ON a.account_id = t.account_id
JOIN silver_clients c ON c.client_id = a.client_id
