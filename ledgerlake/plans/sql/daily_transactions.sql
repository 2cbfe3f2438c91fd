-- uses: facts
SELECT dt, count(*) AS tx_count, round(sum(money), 2)::DOUBLE AS daily_revenue FROM facts GROUP BY dt
