-- uses: silver_clients
SELECT client_id, full_name, city, segment, reg_date AS valid_from, md5(concat_ws('||', city, segment)) AS hash_diff,
       '5999-12-31' AS valid_to, true AS is_current
FROM silver_clients
