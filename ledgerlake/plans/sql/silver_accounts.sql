-- uses: valid_accounts
SELECT * FROM valid_accounts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY client_id, acc_type, balance, open_date, status) = 1
