-- uses: device_events
SELECT record_key, window_start, count(*) AS event_count,
    coalesce(sum(count(*)) OVER (
        PARTITION BY record_key ORDER BY window_start
        RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING
    ), 0)::BIGINT AS previous_hour_events,
    count(DISTINCT device_id) AS active_devices
FROM device_events
GROUP BY record_key, window_start
QUALIFY event_count >= 10 AND 6 * event_count >= previous_hour_events
