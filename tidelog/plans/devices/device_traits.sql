-- What device_behaviour_clusters groups devices by.
-- uses: device_events
SELECT device_id, count(*) AS event_count, count(DISTINCT window_start) AS active_minutes,
    max(minute_events) AS peak_minute_events, count(DISTINCT record_key) AS distinct_blocks
FROM (
    SELECT *, count(*) OVER (PARTITION BY device_id, window_start) AS minute_events
    FROM device_events
)
GROUP BY device_id
