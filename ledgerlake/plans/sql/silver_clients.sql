-- uses: valid_clients
SELECT * FROM valid_clients
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY full_name, city, segment, reg_date) = 1
