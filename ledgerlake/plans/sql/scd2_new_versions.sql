-- uses: scd2_apply, scd2_close
SELECT * FROM scd2_apply SEMI JOIN scd2_close USING (client_id) WHERE is_current
