-- uses: client_revenue
SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, client_id)::INT AS rank_in_city
FROM client_revenue
QUALIFY rank_in_city <= 5
