-- uses: scd2_init, scd2_override_batch
WITH moved AS (
    SELECT b.*, DATE '2024-04-01' AS load_date FROM scd2_override_batch b JOIN scd2_init h USING (client_id)
    WHERE changed AND (valid_from IS NULL OR valid_from <= load_date)
)
SELECT h.* REPLACE (coalesce(m.load_date::VARCHAR, h.valid_to) AS valid_to, m.load_date IS NULL AS is_current)
FROM scd2_init h LEFT JOIN moved m ON m.client_id = h.client_id
UNION ALL
SELECT client_id, full_name, city, segment, load_date, hash_diff, '5999-12-31', true FROM moved
