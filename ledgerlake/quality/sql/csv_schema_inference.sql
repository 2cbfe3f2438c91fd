-- uses: extract_fields
WITH header AS (
    SELECT table_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM (SELECT table_name, arg_min(fields, file_name) AS fields FROM extract_fields WHERE line_no = 1 GROUP BY ALL)
), cells AS (
    SELECT table_name, generate_subscripts(fields, 1)::INT AS column_no, trim(unnest(fields), ' ') AS cell
    FROM extract_fields
    WHERE line_no <> 1
)
SELECT table_name, column_no, column_name, count(cell) AS filled_count,
       count(TRY_CAST(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) AS whole_count,
       count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS number_count,
       count(TRY_CAST(regexp_extract(cell, '^(?:0000.*|(\d{4}-\d\d-\d\d))$', 1) AS DATE)) AS date_count,
       CASE filled_count WHEN 0 THEN 'string' WHEN whole_count THEN 'bigint' WHEN number_count THEN 'double'
                         WHEN date_count THEN 'date' ELSE 'string' END AS inferred_type
FROM header LEFT JOIN cells USING (table_name, column_no)
GROUP BY table_name, column_no, column_name
