-- uses: device_events
SELECT device_id, seen_ms, seen_ms + 21600000 AS alert_ms
FROM (SELECT DISTINCT device_id, event_ms AS seen_ms FROM device_events)
QUALIFY alert_ms < coalesce(
    lead(seen_ms) OVER (PARTITION BY device_id ORDER BY seen_ms), max(seen_ms) OVER ()
)
