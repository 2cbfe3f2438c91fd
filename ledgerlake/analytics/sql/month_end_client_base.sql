-- uses: scd2_replay
SELECT month_end, city, segment, count(*) AS client_count
FROM (SELECT DISTINCT last_day(extract_date) AS month_end FROM client_updates)
JOIN scd2_replay ON (valid_from IS NULL OR valid_from <= month_end) AND valid_to::DATE > month_end
GROUP BY ALL
