WITH judged AS (
    SELECT 'client_extract' AS table_name, client_id AS id, if(client_id IS NULL, 'id', 'valid') AS verdict
    FROM client_extract
    UNION ALL
    SELECT 'account_extract', account_id,
           CASE WHEN account_id IS NULL THEN 'id' WHEN client_id IS NULL THEN 'parent'
                WHEN isfinite(balance) AND balance >= 0 THEN 'valid' ELSE 'value' END
    FROM account_extract
    UNION ALL
    SELECT 'tx_events', tx_id,
           CASE WHEN tx_id IS NULL THEN 'id' WHEN account_id IS NULL THEN 'parent'
                WHEN isfinite(amount) AND amount > 0 THEN 'valid' ELSE 'value' END
    FROM tx_events
)
SELECT table_name, count(verdict) AS bronze_rows, count(*) FILTER (verdict = 'id') AS null_id_rows,
       count(*) FILTER (verdict = 'parent') AS null_parent_rows, count(*) FILTER (verdict = 'value') AS bad_value_rows,
       count(*) FILTER (verdict = 'valid') - count(DISTINCT id) FILTER (verdict = 'valid') AS duplicate_rows,
       count(DISTINCT id) FILTER (verdict = 'valid') AS silver_rows
FROM (VALUES ('client_extract'), ('account_extract'), ('tx_events')) listed(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
