-- uses: scd2_replay
SELECT client_id, full_name, city, segment FROM scd2_replay WHERE is_current
