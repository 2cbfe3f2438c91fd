-- uses: revenue_by_segment, top_clients, daily_transactions
SELECT 'top_clients' AS mart, city AS label, rank_in_city, client_id, NULL::BIGINT AS tx_count, revenue FROM top_clients
UNION ALL
SELECT 'revenue_by_segment', segment, NULL, NULL, tx_count, total_revenue FROM revenue_by_segment
UNION ALL
SELECT 'daily_transactions', dt::VARCHAR, NULL, NULL, tx_count, daily_revenue FROM daily_transactions
