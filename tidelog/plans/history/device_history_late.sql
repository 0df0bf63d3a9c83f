-- uses: enriched_events
SELECT log_partition, log_offset, record_key, device_id, window_start, newest_window_start,
    full_device_count, full_block_count
FROM enriched_events
WHERE expired
