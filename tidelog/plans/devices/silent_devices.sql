-- uses: device_events
SELECT device_id, event_ms AS seen_ms, record_key, device_action,
    max(event_ms) OVER () - event_ms AS silent_ms
FROM device_events
QUALIFY silent_ms >= 21600000 AND row_number() OVER (
    PARTITION BY device_id ORDER BY event_ms DESC, log_partition DESC, log_offset DESC
) = 1
