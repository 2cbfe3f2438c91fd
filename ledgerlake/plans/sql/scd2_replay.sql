-- uses: scd2_upsert_new_clients, silver_clients
SELECT * FROM scd2_upsert_new_clients SEMI JOIN silver_clients USING (client_id)
