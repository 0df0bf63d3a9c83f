-- Every event with its day, and whether its partition had reached a later day.
-- uses: device_events
SELECT log_partition, log_offset, record_key, device_id,
    event_ms // 86400000 * 86400000 AS day_start,
    max(day_start) OVER (PARTITION BY log_partition ORDER BY log_offset) > day_start AS expired
FROM device_events
