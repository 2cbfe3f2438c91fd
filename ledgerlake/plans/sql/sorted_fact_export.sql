-- uses: facts
SELECT row_number() OVER (ORDER BY ts NULLS FIRST, amount DESC, tx_id) AS row_no,
       tx_id, ts, amount, account_id, client_id, city, segment
FROM facts
