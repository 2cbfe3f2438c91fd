-- uses: silver_accounts, latest_account_rows
SELECT *, NULL::DATE AS last_extract_date FROM silver_accounts ANTI JOIN latest_account_rows USING (account_id)
UNION ALL
SELECT * FROM latest_account_rows
