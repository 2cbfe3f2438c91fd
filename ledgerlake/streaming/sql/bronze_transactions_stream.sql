-- uses: decoded_messages
SELECT tx_id, account_id, amount, tx_type, merchant, status, ts FROM decoded_messages
