-- uses: decoded_documents
SELECT log_partition, log_offset, record_key, status, device_id, device_action, payload_count,
    payload_ms, sent_device_count AS device_count, sent_block_count AS block_count,
    sent_last_seen_ms AS last_seen_ms, sent_window_start AS window_start, meta_text
FROM decoded_documents
WHERE log_name = 'device_log'
