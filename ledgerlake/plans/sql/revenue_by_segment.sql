-- uses: facts
SELECT segment, round(sum(money), 2)::DOUBLE AS total_revenue, count(*) AS tx_count,
       (floor(200 * sum(money) + count(*))::HUGEINT // (2 * count(*)))::DOUBLE / 100 AS avg_amount
FROM facts
GROUP BY segment
