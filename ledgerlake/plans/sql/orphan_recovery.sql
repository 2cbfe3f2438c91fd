-- uses: orphan_transactions, silver_accounts, silver_clients
WITH load_days AS (
    SELECT extract_date AS load_day FROM account_updates UNION SELECT extract_date FROM client_updates
), listed AS (
    SELECT account_id, client_id, extract_date FROM account_updates
    WHERE client_id IS NOT NULL AND isfinite(balance) AND balance >= 0
    UNION ALL
    SELECT account_id, client_id, '-infinity'::DATE FROM silver_accounts
), daily_holders AS (
    SELECT account_id, client_id, load_day FROM listed JOIN load_days ON extract_date <= load_day
    QUALIFY row_number() OVER (PARTITION BY account_id, load_day ORDER BY extract_date DESC, client_id) = 1
), releases AS (
    SELECT * FROM daily_holders h
    WHERE client_id IN (SELECT client_id FROM silver_clients)
       OR EXISTS (SELECT 1 FROM client_updates u WHERE u.client_id = h.client_id AND extract_date <= load_day)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY load_day) = 1
)
SELECT o.* EXCLUDE (client_id), load_day AS released_on, r.client_id
FROM orphan_transactions o LEFT JOIN releases r ON r.account_id = o.account_id
