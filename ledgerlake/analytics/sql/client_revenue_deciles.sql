-- uses: client_revenue
SELECT decile, count(*) AS client_count, min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       sum(money)::DOUBLE AS total_revenue, sum(money)::DOUBLE / nullif(sum(sum(money)) OVER (), 0)::DOUBLE AS revenue_share
FROM (
    SELECT revenue, revenue::DECIMAL(38, 2) AS money,
           (1 + 10 * (row_number() OVER (ORDER BY revenue DESC, client_id) - 1) // count(*) OVER ())::INT AS decile
    FROM client_revenue
)
GROUP BY decile
