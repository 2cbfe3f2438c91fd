-- uses: silver_clients, silver_accounts, silver_transactions
SELECT 'clients' AS table_name, (SELECT count(*) FROM client_extract) AS bronze_rows, count(*) AS silver_rows,
       count(*) - count(reg_date) AS null_date_rows, 0::BIGINT AS version_no
FROM silver_clients
UNION ALL
SELECT 'accounts', (SELECT count(*) FROM account_extract), count(*), count(*) - count(open_date), 0 FROM silver_accounts
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM tx_events), count(*), count(*) - count(ts), 0 FROM silver_transactions
