-- uses: enriched_events, resume_offsets
SELECT log_partition, log_offset, if(log_offset < resume_offset, 1, 2) AS run_no, record_key,
    device_id, event_ms, window_start, device_count, block_count, last_seen_ms
FROM enriched_events LEFT JOIN resume_offsets USING (log_name, log_partition)
