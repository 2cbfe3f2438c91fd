-- uses: scd2_init, latest_observations, scd2_change_set
WITH changed AS (SELECT b.* FROM latest_observations b JOIN scd2_change_set USING (client_id) WHERE change_kind = 'changed')
SELECT h.* REPLACE (coalesce(c.load_date::VARCHAR, h.valid_to) AS valid_to, c.load_date IS NULL AS is_current)
FROM scd2_init h LEFT JOIN changed c ON c.client_id = h.client_id
UNION ALL
SELECT client_id, full_name, city, segment, load_date, hash_diff, '5999-12-31', true FROM changed
