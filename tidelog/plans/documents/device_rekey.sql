-- uses: decoded_documents
SELECT log_partition, log_offset, device_id AS new_key, event_ms, device_action, payload_count,
    sent_last_seen_ms AS last_seen_ms,
    format('offset={},partition={}', log_offset, log_partition) AS meta_text
FROM decoded_documents
WHERE log_name = 'device_log' AND device_id IS NOT NULL
