-- uses: distinct_events
SELECT window_start, merchant, count(*) AS event_count, count(*) FILTER (status = 'failed') AS failed_count,
       failed_count / event_count AS failure_rate
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, ts) - unnest([0, 1, 2, 3]) * INTERVAL 15 MINUTES AS window_start
    FROM distinct_events
    WHERE ts IS NOT NULL
)
GROUP BY window_start, merchant
