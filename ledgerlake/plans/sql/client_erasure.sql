-- uses: snapshot_diff, layer_row_counts, silver_clients, valid_accounts, valid_transactions
WITH erased_clients AS (
    SELECT client_id, true AS listed FROM snapshot_diff WHERE change_kind = 'removed'
), erased_accounts AS (
    SELECT account_id FROM account_extract LEFT JOIN erased_clients USING (client_id)
    WHERE client_id IS NOT NULL
    GROUP BY account_id HAVING count(listed) = count(*)
), clients AS (
    SELECT * FROM silver_clients ANTI JOIN erased_clients USING (client_id)
), accounts AS (
    SELECT account_id, min(client_id) AS client_id FROM valid_accounts ANTI JOIN erased_clients USING (client_id)
    GROUP BY account_id
), transactions AS (
    SELECT * FROM valid_transactions ANTI JOIN erased_accounts USING (account_id)
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY account_id, amount, tx_type, merchant, status, ts) = 1
), completed AS (
    SELECT * FROM transactions JOIN accounts USING (account_id) JOIN clients USING (client_id)
    WHERE status = 'completed'
), counts_before (layer, table_name, rows_before) AS (
    SELECT * FROM layer_row_counts
    UNION ALL SELECT 'silver', 'client_history', count(*) FROM silver_clients
), counts_after (layer, table_name, rows_after) AS (
    SELECT 'bronze', 'clients', count(*) FROM client_extract ANTI JOIN erased_clients USING (client_id)
    UNION ALL SELECT 'bronze', 'accounts', count(*)
        FROM account_extract ANTI JOIN erased_clients USING (client_id) ANTI JOIN erased_accounts USING (account_id)
    UNION ALL SELECT 'bronze', 'transactions', count(*) FROM tx_events ANTI JOIN erased_accounts USING (account_id)
    UNION ALL SELECT 'silver', 'clients', count(*) FROM clients
    UNION ALL SELECT 'silver', 'client_history', count(*) FROM clients
    UNION ALL SELECT 'silver', 'accounts', count(*) FROM accounts
    UNION ALL SELECT 'silver', 'transactions', count(*) FROM transactions
    UNION ALL SELECT 'gold', 'revenue_by_segment', count(*) FROM (SELECT DISTINCT segment FROM completed)
    UNION ALL SELECT 'gold', 'daily_transactions', count(*) FROM (SELECT DISTINCT ts::DATE FROM completed)
    UNION ALL SELECT 'gold', 'top_clients', coalesce(sum(ranked), 0)::BIGINT
        FROM (SELECT least(count(DISTINCT client_id), 5) AS ranked FROM completed GROUP BY city)
)
SELECT * FROM counts_before JOIN counts_after USING (layer, table_name)
