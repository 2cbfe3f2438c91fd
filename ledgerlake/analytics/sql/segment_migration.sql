-- uses: scd2_client_history
SELECT date_trunc('month', valid_from)::DATE AS month_start, previous_segment AS from_segment, segment AS to_segment,
       count(*) AS move_count, count(DISTINCT client_id) AS client_count
FROM scd2_client_history
WHERE version_no > 1 AND segment IS DISTINCT FROM previous_segment
GROUP BY ALL
