-- uses: extract_fields
SELECT TRY_CAST(regexp_extract(fields[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS client_id,
       fields[2] AS full_name, fields[3] AS city, fields[4] AS segment, fields[5] AS reg_date
FROM extract_fields
WHERE table_name = 'client_csv' AND line_no <> 1
