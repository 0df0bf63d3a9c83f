-- uses: device_events
SELECT log_partition, device_id, log_offset, record_key, event_ms AS seen_ms, device_action,
    payload_count
FROM device_events
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY log_partition, device_id)
