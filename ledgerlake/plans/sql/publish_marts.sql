-- uses: revenue_by_segment, top_clients, daily_transactions
SELECT 'revenue_by_segment' AS table_name, 'segment,total_revenue,tx_count,avg_amount' AS column_names,
       count(*) AS served_rows, 0::BIGINT AS held_back_rows
FROM revenue_by_segment
UNION ALL
SELECT 'top_clients', 'city,rank_in_city,client_id,full_name,revenue', count(city), count(*) - count(city)
FROM top_clients
UNION ALL
SELECT 'daily_transactions', 'dt,tx_count,daily_revenue', count(dt), count(*) - count(dt) FROM daily_transactions
