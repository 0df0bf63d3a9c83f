-- uses: device_events
SELECT log_partition, log_offset, record_key, device_id, event_ms, window_start,
    (row_number() OVER (
        PARTITION BY device_id, window_start ORDER BY event_ms, log_partition, log_offset
    ) - 1)::INTEGER AS device_count,
    (row_number() OVER (
        PARTITION BY record_key, window_start ORDER BY event_ms, log_partition, log_offset
    ) - 1)::INTEGER AS block_count,
    lag(event_ms, 1, own_seen_ms) OVER (
        PARTITION BY device_id ORDER BY event_ms, log_partition, log_offset
    ) AS last_seen_ms
FROM device_events
