-- uses: decoded_messages
SELECT msg_partition, msg_offset, arrived_at,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN tx_id IS NULL THEN 'no_tx_id'
            WHEN account_id IS NULL THEN 'no_account_id'
            WHEN amount IS NULL OR NOT isfinite(amount) OR amount <= 0 THEN 'bad_amount' END AS reason,
       octet_length(payload)::INT AS payload_bytes
FROM decoded_messages
WHERE reason IS NOT NULL
