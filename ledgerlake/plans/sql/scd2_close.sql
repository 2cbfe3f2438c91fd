-- uses: scd2_apply
SELECT * FROM scd2_apply WHERE NOT is_current
