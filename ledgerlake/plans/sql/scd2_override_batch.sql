-- uses: scd2_init, silver_accounts
SELECT client_id, full_name, city, segment, md5(concat_ws('||', city, segment)) AS hash_diff,
       md5(concat_ws('||', city, segment)) <> h.hash_diff AS changed
FROM (
    SELECT * REPLACE (
        if(client_id IN (SELECT client_id FROM silver_accounts WHERE balance >= 500000), 'private', segment) AS segment
    )
    FROM scd2_init
) h
