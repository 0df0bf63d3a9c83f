-- uses: enriched_events
SELECT log_partition, device_id, log_offset, record_key, event_ms, window_start, device_count,
    block_count, last_seen_ms, count(*) OVER device AS logged_events
FROM enriched_events
WINDOW device AS (PARTITION BY log_partition, device_id)
QUALIFY log_offset = max(log_offset) OVER device
