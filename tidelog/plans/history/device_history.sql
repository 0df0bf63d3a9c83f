-- uses: enriched_events
SELECT log_partition, log_offset, topic, record_key, device_id, device_action, payload_count,
    event_ms, window_start, device_count, block_count, last_seen_ms
FROM enriched_events
