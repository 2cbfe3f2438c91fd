WITH RECURSIVE holdings AS (
    SELECT * FROM (SELECT account_id, client_id FROM account_extract UNION SELECT account_id, client_id FROM account_updates)
    WHERE account_id IS NOT NULL AND client_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.client_id, b.client_id AS other FROM holdings a JOIN holdings b USING (account_id)
), reached(client_id, group_id) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, client_id FROM holdings
    UNION ALL
    SELECT l.other, min(r.group_id)
    FROM reached r JOIN links l USING (client_id) JOIN recurring.reached known ON known.client_id = l.other
    WHERE r.group_id < known.group_id
    GROUP BY l.other
), sizes AS (
    SELECT group_id, count(DISTINCT client_id) AS group_clients, count(DISTINCT account_id) AS group_accounts
    FROM reached JOIN holdings USING (client_id)
    GROUP BY group_id
)
SELECT client_id, group_id, group_clients, group_accounts FROM reached JOIN sizes USING (group_id)
