SELECT table_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name,
       unnest(types) AS data_type
FROM (VALUES
    ('clients', ['client_id', 'full_name', 'city', 'segment', 'reg_date'],
                ['bigint', 'string', 'string', 'string', 'date']),
    ('accounts', ['account_id', 'client_id', 'acc_type', 'balance', 'open_date', 'status'],
                 ['bigint', 'bigint', 'string', 'double', 'date', 'string']),
    ('transactions', ['tx_id', 'account_id', 'amount', 'tx_type', 'merchant', 'status', 'ts'],
                     ['bigint', 'bigint', 'double', 'string', 'string', 'string', 'timestamp'])
) listed(table_name, names, types)
