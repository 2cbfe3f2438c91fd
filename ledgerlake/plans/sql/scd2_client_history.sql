-- uses: scd2_replay
SELECT client_id, (row_number() OVER timeline)::INT AS version_no, city, segment, valid_from, valid_to, is_current,
       lag(city) OVER timeline AS previous_city, lag(segment) OVER timeline AS previous_segment,
       if(is_current, NULL, valid_to::DATE - valid_from)::INT AS days_valid
FROM scd2_replay
WINDOW timeline AS (PARTITION BY client_id ORDER BY valid_from NULLS FIRST, valid_to)
