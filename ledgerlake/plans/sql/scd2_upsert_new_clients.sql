-- uses: scd2_init, client_observations
WITH states AS (
    SELECT client_id, full_name, city, segment, valid_from, hash_diff, 0 AS step FROM scd2_init
    UNION ALL
    SELECT client_id, o.full_name, o.city, o.segment, o.extract_date, o.hash_diff, 1
    FROM client_observations o LEFT JOIN scd2_init h USING (client_id)
    WHERE h.valid_from IS NULL OR h.valid_from <= o.extract_date
), changes AS (
    SELECT * FROM states
    QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY client_id ORDER BY step, valid_from)
)
SELECT * EXCLUDE (step), coalesce((lead(valid_from) OVER timeline)::VARCHAR, '5999-12-31') AS valid_to,
       lead(valid_from) OVER timeline IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY client_id ORDER BY step, valid_from)
