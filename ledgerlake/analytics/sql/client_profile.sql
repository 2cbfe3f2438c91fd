-- uses: silver_clients, silver_accounts, facts
WITH holdings AS (
    SELECT client_id, city, segment, count(account_id) AS account_count,
           count(*) FILTER (status = 'blocked') AS blocked_accounts,
           round(coalesce(sum(balance::VARCHAR::DECIMAL(38, 12)), 0), 2)::DOUBLE AS total_balance
    FROM silver_clients LEFT JOIN silver_accounts USING (client_id)
    GROUP BY ALL
), activity AS (
    SELECT client_id, count(tx_id) AS tx_count, round(coalesce(sum(money), 0), 2)::DOUBLE AS revenue,
           min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT merchant) AS merchant_count
    FROM silver_clients LEFT JOIN facts USING (client_id)
    GROUP BY client_id
), favourites AS (
    SELECT client_id, merchant AS top_merchant FROM facts WHERE merchant IS NOT NULL
    GROUP BY client_id, merchant
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, merchant) = 1
)
SELECT * FROM holdings JOIN activity USING (client_id) LEFT JOIN favourites USING (client_id)
