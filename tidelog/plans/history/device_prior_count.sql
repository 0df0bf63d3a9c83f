-- uses: daily_events
SELECT log_partition, log_offset, device_id, day_start AS window_start,
    if(expired, 0, row_number() OVER (
        PARTITION BY log_partition, device_id, day_start ORDER BY log_offset
    ) - 1)::INTEGER AS device_count
FROM daily_events
