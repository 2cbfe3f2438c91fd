-- uses: silver_transactions, stream_silver_transactions
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept' WHEN count(*) OVER (PARTITION BY tx_id) = 2 THEN 'replaced' ELSE 'inserted' END
           AS change_kind
FROM (SELECT *, true AS is_stored FROM silver_transactions UNION ALL SELECT *, false FROM stream_silver_transactions)
QUALIFY row_number() OVER (
    PARTITION BY tx_id ORDER BY account_id, amount, tx_type, merchant, status, ts, is_stored DESC
) = 1
