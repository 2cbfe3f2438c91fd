-- uses: scd2_client_history
SELECT count(*) AS total_versions, count(*) FILTER (is_current) AS open_versions,
       count(*) FILTER (NOT is_current) AS closed_versions,
       count(DISTINCT client_id) FILTER (NOT is_current) AS changed_clients,
       coalesce(max(version_no), 0)::BIGINT AS most_versions
FROM scd2_client_history
