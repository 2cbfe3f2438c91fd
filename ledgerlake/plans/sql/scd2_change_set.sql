-- uses: scd2_init, latest_observations
SELECT client_id,
       CASE WHEN h.client_id IS NULL THEN 'new'
            WHEN b.client_id IS NULL THEN 'absent'
            WHEN h.hash_diff = b.hash_diff AND h.full_name IS NOT DISTINCT FROM b.full_name THEN 'unchanged'
            WHEN h.hash_diff = b.hash_diff THEN 'name_only'
            WHEN h.valid_from > b.load_date THEN 'backdated'
            ELSE 'changed' END AS change_kind,
       h.hash_diff AS old_hash, b.hash_diff AS new_hash
FROM scd2_init h FULL JOIN latest_observations b USING (client_id)
