-- uses: silver_transactions
SELECT merchant, count(*) AS tx_count, count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'pending') AS pending_count, count(*) FILTER (status = 'failed') AS failed_count,
       tx_count - completed_count - pending_count - failed_count AS other_count, failed_count / tx_count AS failure_rate,
       round(sum(if(status = 'failed', amount, 0)::VARCHAR::DECIMAL(38, 12)), 2)::DOUBLE AS failed_amount
FROM silver_transactions
GROUP BY merchant
