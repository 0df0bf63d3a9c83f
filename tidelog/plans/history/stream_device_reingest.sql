-- uses: device_reingest
SELECT log_partition, record_key, log_offset, device_id, device_action, payload_count, event_ms
FROM device_reingest
