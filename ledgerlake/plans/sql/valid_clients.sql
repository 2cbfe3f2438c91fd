SELECT client_id, full_name, trim(city, ' ') AS city, segment,
       TRY_CAST(regexp_extract(reg_date, '^\s*(?:0000.*|(\d{4}-\d\d-\d\d))\s*$', 1) AS DATE) AS reg_date
FROM client_extract
WHERE client_id IS NOT NULL
