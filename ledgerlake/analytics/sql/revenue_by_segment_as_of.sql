-- uses: facts, scd2_replay
SELECT month_start, h.segment, count(*) AS tx_count, round(sum(money), 2)::DOUBLE AS total_revenue
FROM facts JOIN scd2_replay h USING (client_id)
WHERE (valid_from IS NULL OR valid_from <= dt) AND valid_to::DATE > dt
GROUP BY ALL
