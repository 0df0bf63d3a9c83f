-- uses: device_events
SELECT device_id, device_action, window_start, count(*) AS event_count
FROM device_events
GROUP BY ALL
