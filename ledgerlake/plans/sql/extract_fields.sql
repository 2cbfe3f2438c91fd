SELECT table_name, file_name, line_no,
       [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM (SELECT 'client_csv' AS table_name, * FROM client_csv UNION ALL SELECT 'account_csv', * FROM account_csv)
WHERE regexp_matches(line_text, '\S')
