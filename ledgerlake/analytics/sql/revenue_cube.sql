-- uses: facts
SELECT grouping(month_start) = 1 AS all_months, grouping(city) = 1 AS all_cities, grouping(segment) = 1 AS all_segments,
       month_start, city, segment, count(*) AS tx_count, count(DISTINCT client_id) AS client_count,
       round(sum(money), 2)::DOUBLE AS revenue
FROM facts
GROUP BY CUBE (month_start, city, segment)
HAVING count(*) > 0
