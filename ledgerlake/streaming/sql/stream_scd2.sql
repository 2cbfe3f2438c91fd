-- uses: scd2_replay
-- The stream must end where loading the extracts in date order does.
SELECT * FROM scd2_replay
