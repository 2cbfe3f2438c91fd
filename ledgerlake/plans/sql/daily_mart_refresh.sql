-- uses: incremental_silver_merge, silver_accounts, silver_clients, daily_transactions
SELECT refreshed.*, earlier.tx_count AS previous_tx_count, earlier.daily_revenue AS previous_revenue
FROM (
    SELECT t.ts::DATE AS dt, count(*) AS tx_count, round(sum(amount::VARCHAR::DECIMAL(38, 12)), 2)::DOUBLE AS daily_revenue
    FROM incremental_silver_merge t JOIN silver_accounts USING (account_id) JOIN silver_clients USING (client_id)
    WHERE t.status = 'completed'
    GROUP BY ALL
) refreshed
LEFT JOIN daily_transactions earlier ON earlier.dt IS NOT DISTINCT FROM refreshed.dt
