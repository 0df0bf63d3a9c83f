-- uses: enriched_events
WITH hourly AS (
    SELECT log_partition, log_offset, record_key, device_id, event_ms, last_seen_ms,
        event_ms // 3600000 * 3600000 AS hour_start,
        max(hour_start) OVER (PARTITION BY log_partition ORDER BY log_offset)
            >= hour_start + 6 * 3600000 AS expired
    FROM enriched_events
)
SELECT log_partition, log_offset, record_key, device_id, event_ms, hour_start AS window_start,
    if(expired, 0, row_number() OVER (
        PARTITION BY log_partition, device_id, hour_start ORDER BY log_offset
    ) - 1)::INTEGER AS device_count,
    if(expired, 0, row_number() OVER (
        PARTITION BY log_partition, record_key, hour_start ORDER BY log_offset
    ) - 1)::INTEGER AS block_count,
    last_seen_ms, expired
FROM hourly
