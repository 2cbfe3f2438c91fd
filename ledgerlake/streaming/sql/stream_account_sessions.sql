-- uses: distinct_events
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY account_id ORDER BY ts) > INTERVAL 30 MINUTES AS after_pause
    FROM distinct_events
    WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY ts) AS session_no FROM marked
)
SELECT account_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       round(sum(amount::VARCHAR::DECIMAL(38, 12)), 2)::DOUBLE AS total_amount
FROM numbered
GROUP BY account_id, session_no
