-- uses: enriched_events
SELECT log_partition, record_key, log_offset, device_id, device_action, payload_count, event_ms,
    window_start, device_count, block_count, last_seen_ms
FROM enriched_events
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY log_partition, record_key)
