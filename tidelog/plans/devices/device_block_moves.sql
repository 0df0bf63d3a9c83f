-- uses: device_events
SELECT log_partition, log_offset, device_id, event_ms,
    lag(record_key) OVER in_time AS from_key,
    record_key AS to_key,
    event_ms - lag(event_ms) OVER in_time AS gap_ms,
    log_partition <> lag(log_partition) OVER in_time AS changed_partition
FROM device_events
WINDOW in_time AS (PARTITION BY device_id ORDER BY event_ms, log_partition, log_offset)
QUALIFY from_key <> to_key
