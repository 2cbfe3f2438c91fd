-- uses: client_observations
SELECT *, (SELECT max(extract_date) FROM client_updates) AS load_date
FROM client_observations
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY extract_date DESC) = 1
