-- uses: decoded_documents
SELECT log_partition, log_offset, device_id, event_ms, event_ms // 60000 * 60000 AS window_start,
    coalesce(sent_device_count, 0) AS device_count,
    coalesce(sent_block_count, 0) AS block_count,
    coalesce(sent_last_seen_ms, 0) AS last_seen_ms,
    format('offset={},partition={},topic={}', log_offset, log_partition, topic) AS meta_text
FROM decoded_documents
WHERE log_name = 'device_log' AND status = 'ok'
