-- uses: device_events
SELECT record_key, window_start, window_start + 60000 AS window_end, count(*) AS event_count
FROM device_events
GROUP BY ALL
