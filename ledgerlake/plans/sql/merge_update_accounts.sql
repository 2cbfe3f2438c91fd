-- uses: silver_accounts, latest_account_rows
SELECT t.account_id, t.client_id, t.acc_type, if(s.account_id IS NULL, t.balance, s.balance) AS balance, t.open_date,
       if(s.account_id IS NULL, t.status, s.status) AS status, s.account_id IS NOT NULL AS updated
FROM silver_accounts t
LEFT JOIN latest_account_rows s
  ON s.account_id = t.account_id AND t.status = 'active'
 AND (s.balance <> t.balance OR s.status IS DISTINCT FROM t.status)
