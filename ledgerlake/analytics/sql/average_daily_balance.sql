WITH kept AS (
    SELECT account_id, client_id, balance, extract_date
    FROM (SELECT * FROM account_updates UNION ALL SELECT *, DATE '2023-11-30' FROM account_extract)
    WHERE account_id IS NOT NULL AND client_id IS NOT NULL AND isfinite(balance) AND balance >= 0
    QUALIFY row_number() OVER (PARTITION BY account_id, extract_date ORDER BY client_id, acc_type, balance) = 1
), days AS (
    SELECT account_id,
           unnest(generate_series(min(extract_date), (SELECT max(extract_date) FROM kept), INTERVAL 1 DAY))::DATE AS dt
    FROM kept
    GROUP BY account_id
)
SELECT d.account_id, date_trunc('month', dt)::DATE AS month_start, arg_max(client_id, dt) AS client_id,
       count(*)::INT AS day_count,
       (floor(200 * sum(balance::VARCHAR::DECIMAL(38, 12)) + count(*))::HUGEINT // (2 * count(*)))::DOUBLE / 100
           AS avg_balance,
       min(balance) AS min_balance, arg_max(balance, dt) AS closing_balance
FROM days d ASOF JOIN kept k ON k.account_id = d.account_id AND k.extract_date <= d.dt
GROUP BY ALL
