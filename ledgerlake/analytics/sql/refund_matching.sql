-- uses: silver_transactions
SELECT r.tx_id AS refund_tx_id, r.account_id, r.merchant, r.amount, r.ts AS refund_ts,
       p.tx_id AS purchase_tx_id, p.ts AS purchase_ts
FROM silver_transactions r
LEFT JOIN (SELECT * FROM silver_transactions WHERE status = 'completed' AND tx_type = 'purchase') p
  ON p.account_id = r.account_id AND p.merchant = r.merchant AND p.amount = r.amount
 AND p.ts BETWEEN r.ts - INTERVAL 720 HOURS AND r.ts
WHERE r.status = 'completed' AND r.tx_type = 'refund'
QUALIFY row_number() OVER (PARTITION BY r.tx_id ORDER BY p.ts DESC, p.tx_id DESC) = 1
