-- uses: facts, scd2_replay
SELECT tx_id, client_id, account_id, amount, ts, city, segment
FROM facts
WHERE client_id IN (SELECT client_id FROM scd2_replay WHERE NOT is_current)
