-- uses: distinct_events
SELECT DISTINCT f.tx_id AS failed_tx_id, f.ts AS failed_ts, r.tx_id AS retry_tx_id, r.ts AS retry_ts,
       account_id, merchant, amount
FROM distinct_events f JOIN distinct_events r USING (account_id, merchant, amount)
WHERE f.status = 'failed' AND r.status = 'completed' AND f.tx_id <> r.tx_id
  AND r.ts > f.ts AND r.ts <= f.ts + INTERVAL 10 MINUTES
