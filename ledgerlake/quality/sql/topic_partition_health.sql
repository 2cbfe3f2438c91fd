SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS message_count,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, max(arrived_at) AS last_arrival
FROM (
    SELECT *, msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS skipped
    FROM tx_messages
)
GROUP BY msg_partition
