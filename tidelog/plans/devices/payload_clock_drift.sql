-- uses: device_events
SELECT device_id, count(*) AS event_count, min(drift) AS min_drift_ms,
    list(drift ORDER BY drift)[(count(*) + 1) // 2] AS median_drift_ms,
    max(drift) AS max_drift_ms, count(*) FILTER (abs(drift) > 60000) AS far_events
FROM (SELECT device_id, payload_ms - event_ms AS drift FROM device_events WHERE payload_ms > 0)
GROUP BY device_id
