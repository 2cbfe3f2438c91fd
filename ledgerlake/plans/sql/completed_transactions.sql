-- uses: enrich_transactions
SELECT * FROM enrich_transactions WHERE status = 'completed'
