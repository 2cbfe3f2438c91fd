-- uses: bronze_transactions_stream
SELECT * FROM tx_events UNION ALL SELECT * FROM bronze_transactions_stream
