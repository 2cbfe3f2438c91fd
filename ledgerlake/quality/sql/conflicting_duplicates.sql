-- uses: valid_clients, valid_accounts, valid_transactions
WITH cleaned AS (
    SELECT 'client_extract' AS table_name, client_id AS key_id, ['full_name', 'city', 'segment', 'reg_date'] AS names,
           [full_name, city, segment, reg_date::VARCHAR] AS cells
    FROM valid_clients
    UNION ALL
    SELECT 'account_extract', account_id, ['client_id', 'acc_type', 'balance', 'open_date', 'status'],
           [client_id::VARCHAR, acc_type, abs(balance)::VARCHAR, open_date::VARCHAR, status]
    FROM valid_accounts
    UNION ALL
    SELECT 'tx_events', tx_id, ['account_id', 'amount', 'tx_type', 'merchant', 'status', 'ts'],
           [account_id::VARCHAR, amount::VARCHAR, tx_type, merchant, status, ts::VARCHAR]
    FROM valid_transactions
), per_id AS (
    SELECT table_name, key_id, names, count(*) AS row_count, list(DISTINCT cells) AS variants FROM cleaned GROUP BY ALL
)
SELECT table_name, key_id, row_count, len(variants) AS variant_count,
       array_to_string(list_filter(names, lambda name, place:
           list_bool_or([cells[place] IS DISTINCT FROM variants[1][place] FOR cells IN variants])
       ), ',') AS differing_columns
FROM per_id
WHERE len(variants) > 1
