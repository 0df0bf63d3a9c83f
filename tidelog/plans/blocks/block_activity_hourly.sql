-- uses: device_events
WITH marked AS (
    SELECT *, event_ms // 3600000 * 3600000 AS hour_start,
        min(hour_start) OVER (PARTITION BY record_key, device_id) AS first_hour,
        count(*) OVER (PARTITION BY record_key, window_start) AS minute_events
    FROM device_events
)
SELECT record_key, hour_start, count(*) AS event_count,
    count(DISTINCT device_id) AS active_devices,
    count(DISTINCT device_id) FILTER (hour_start = first_hour) AS new_devices,
    max(minute_events) AS peak_minute_events
FROM marked
GROUP BY ALL
