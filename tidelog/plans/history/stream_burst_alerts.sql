-- uses: enriched_events
SELECT log_partition, log_offset, 'device' AS scope, device_id AS alert_key, event_ms, window_start
FROM enriched_events
WHERE device_count = 9
UNION ALL
SELECT log_partition, log_offset, 'block', record_key, event_ms, window_start
FROM enriched_events
WHERE block_count = 19
