-- uses: device_events, device_history_global, resume_offsets
WITH before AS (
    SELECT log_partition, log_offset,
        (row_number() OVER (
            PARTITION BY device_id, window_start ORDER BY event_ms, log_partition, log_offset
        ) - 1)::INTEGER AS previous_device_count,
        (row_number() OVER (
            PARTITION BY record_key, window_start ORDER BY event_ms, log_partition, log_offset
        ) - 1)::INTEGER AS previous_block_count,
        lag(event_ms, 1, own_seen_ms) OVER (
            PARTITION BY device_id ORDER BY event_ms, log_partition, log_offset
        ) AS previous_last_seen_ms
    FROM device_events JOIN resume_offsets USING (log_name, log_partition)
    WHERE log_offset < resume_offset
)
SELECT log_partition, log_offset, record_key, device_id, event_ms, previous_device_count,
    device_count, previous_block_count, block_count, previous_last_seen_ms, last_seen_ms
FROM before JOIN device_history_global USING (log_partition, log_offset)
WHERE previous_device_count <> device_count
    OR previous_block_count <> block_count
    OR previous_last_seen_ms <> last_seen_ms
