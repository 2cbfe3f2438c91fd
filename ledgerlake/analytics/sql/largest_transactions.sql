-- uses: facts
SELECT row_number() OVER (ORDER BY amount DESC, tx_id)::INT AS row_no,
       tx_id, amount, tx_type, merchant, ts, client_id, full_name, city
FROM facts
QUALIFY row_no <= 20
