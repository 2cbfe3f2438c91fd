-- uses: silver_transactions, facts
SELECT dt, count(*) AS silver_count, round(sum(money), 2)::DOUBLE AS silver_amount,
       count(*) FILTER (fate = 'open') AS not_completed_count,
       round(sum(if(fate = 'open', money, 0)), 2)::DOUBLE AS not_completed_amount,
       count(*) FILTER (fate = 'orphan') AS orphan_count,
       round(sum(if(fate = 'orphan', money, 0)), 2)::DOUBLE AS orphan_amount,
       count(*) FILTER (fate = 'mart') AS mart_count, round(sum(if(fate = 'mart', money, 0)), 2)::DOUBLE AS mart_amount
FROM (
    SELECT ts::DATE AS dt, amount::VARCHAR::DECIMAL(38, 12) AS money,
           CASE WHEN tx_id IN (SELECT tx_id FROM facts) THEN 'mart' WHEN status = 'completed' THEN 'orphan' ELSE 'open' END
               AS fate
    FROM silver_transactions
)
GROUP BY dt
