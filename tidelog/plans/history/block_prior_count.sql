-- uses: daily_events
SELECT log_partition, log_offset, record_key, day_start AS window_start,
    if(expired, 0, row_number() OVER (
        PARTITION BY log_partition, record_key, day_start ORDER BY log_offset
    ) - 1)::INTEGER AS block_count
FROM daily_events
