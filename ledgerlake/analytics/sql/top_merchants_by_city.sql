-- uses: facts
SELECT city, row_number() OVER (PARTITION BY city ORDER BY round(sum(money), 2) DESC, merchant)::INT AS rank_in_city,
       merchant, round(sum(money), 2)::DOUBLE AS revenue, count(*) AS tx_count, count(DISTINCT client_id) AS client_count
FROM facts
WHERE tx_type = 'purchase' AND merchant IS NOT NULL
GROUP BY city, merchant
QUALIFY rank_in_city <= 5
