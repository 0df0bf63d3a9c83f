-- uses: device_events
WITH newest AS (
    SELECT * FROM device_events
    QUALIFY window_start = max(window_start) OVER (PARTITION BY log_partition)
)
SELECT log_partition, 'device' AS scope, device_id AS counter_key, window_start,
    count(*) AS event_count
FROM newest
GROUP BY ALL
UNION ALL
SELECT log_partition, 'block', record_key, window_start, count(*) FROM newest GROUP BY ALL
