-- uses: table_updates
SELECT log_partition, record_key, log_offset, event_ms AS seen_ms, device_id, device_action,
    payload_count
FROM table_updates
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY log_partition, record_key) AND NOT is_delete
