-- uses: decoded_messages
SELECT DISTINCT tx_id, account_id, amount, tx_type, merchant, status, event_time AS ts
FROM decoded_messages
WHERE tx_id IS NOT NULL AND account_id IS NOT NULL AND isfinite(amount) AND amount > 0
