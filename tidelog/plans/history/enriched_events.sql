-- Every event with its history among the earlier offsets of its partition.
-- uses: device_events
WITH counted AS (
    SELECT *,
        max(window_start) OVER (
            PARTITION BY log_partition ORDER BY log_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_window_start,
        (row_number() OVER (
            PARTITION BY log_partition, device_id, window_start ORDER BY log_offset
        ) - 1)::INTEGER AS full_device_count,
        (row_number() OVER (
            PARTITION BY log_partition, record_key, window_start ORDER BY log_offset
        ) - 1)::INTEGER AS full_block_count,
        lag(event_ms) OVER (PARTITION BY log_partition, device_id ORDER BY log_offset)
            AS previous_ms
    FROM device_events
)
SELECT *,
    coalesce(newest_window_start > window_start, false) AS expired,
    if(expired, 0, full_device_count) AS device_count,
    if(expired, 0, full_block_count) AS block_count,
    coalesce(previous_ms, own_seen_ms) AS last_seen_ms
FROM counted
