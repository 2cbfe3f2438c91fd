-- uses: decoded_messages
SELECT arrived_at::DATE AS arrival_day,
       CASE WHEN seconds IS NULL THEN 'unknown' WHEN seconds < 0 THEN 'early' WHEN seconds < 60 THEN 'under_minute'
            WHEN seconds < 3600 THEN 'under_hour' WHEN seconds < 86400 THEN 'under_day' ELSE 'later' END AS lag_class,
       count(*) AS message_count, max(seconds) AS max_lag_seconds
FROM (SELECT arrived_at, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS seconds FROM decoded_messages)
GROUP BY ALL
