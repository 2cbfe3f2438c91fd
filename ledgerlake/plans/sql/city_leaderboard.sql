-- uses: silver_clients, top_clients
SELECT * FROM top_clients
WHERE city = (SELECT city FROM silver_clients WHERE city <> '' GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
