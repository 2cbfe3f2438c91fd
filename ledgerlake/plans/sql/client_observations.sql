SELECT *, md5(concat_ws('||', city, segment)) AS hash_diff
FROM (SELECT * REPLACE (trim(city, ' ') AS city) FROM client_updates WHERE client_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY client_id, extract_date ORDER BY full_name, city, segment) = 1
