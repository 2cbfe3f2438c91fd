-- uses: completed_transactions
SELECT *, amount::VARCHAR::DECIMAL(38, 12) AS money, ts::DATE AS dt, date_trunc('month', ts)::DATE AS month_start
FROM completed_transactions
