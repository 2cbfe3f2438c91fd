WITH cells AS (
    SELECT 'client_extract' AS table_name,
           unnest([client_id::VARCHAR, full_name, city, segment, reg_date]) AS value, unnest(range(5)) AS place
    FROM client_extract
    UNION ALL
    SELECT 'account_extract',
           unnest([account_id::VARCHAR, client_id::VARCHAR, acc_type, if(balance = 0, 0, balance)::VARCHAR,
                   open_date, status]),
           unnest(range(6))
    FROM account_extract
    UNION ALL
    SELECT 'tx_events',
           unnest([tx_id::VARCHAR, account_id::VARCHAR, if(amount = 0, 0, amount)::VARCHAR,
                   tx_type, merchant, status, ts]),
           unnest(range(7))
    FROM tx_events
), names AS (
    SELECT table_name, unnest(names) AS column_name, unnest(range(len(names))) AS place
    FROM (VALUES ('client_extract', ['client_id', 'full_name', 'city', 'segment', 'reg_date']),
                 ('account_extract', ['account_id', 'client_id', 'acc_type', 'balance', 'open_date', 'status']),
                 ('tx_events', ['tx_id', 'account_id', 'amount', 'tx_type', 'merchant', 'status', 'ts'])
    ) listed(table_name, names)
)
SELECT table_name, column_name, count(c.place) AS row_count, count(c.place) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(regexp_matches(column_name, '_id|amount|balance'), NULL, count(*) FILTER (trim(value, ' ') = '')) AS blank_count,
       if(regexp_matches(column_name, '_id|amount|balance'), NULL, max(length(value)))::INT AS max_length
FROM names LEFT JOIN cells c USING (table_name, place)
GROUP BY table_name, column_name
