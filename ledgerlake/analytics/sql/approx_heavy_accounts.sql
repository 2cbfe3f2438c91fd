SELECT account_id, count(*) AS estimated_rows, (SELECT count(account_id) FROM tx_events) AS total_rows
FROM tx_events
WHERE account_id IS NOT NULL
GROUP BY account_id
HAVING 200 * count(*) >= (SELECT count(account_id) FROM tx_events)
