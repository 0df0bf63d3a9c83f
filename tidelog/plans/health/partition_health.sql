-- uses: device_events
WITH arrivals AS (
    SELECT log_partition, log_offset, record_key AS event_key,
        max(event_ms) OVER (PARTITION BY log_partition ORDER BY log_offset) - event_ms AS lateness,
        count(*) OVER (PARTITION BY log_partition, record_key) AS key_events
    FROM device_events
)
SELECT log_partition, count(*) AS record_count, count(lateness) AS event_count,
    count(*) FILTER (lateness > 0) AS late_events, max(lateness) AS max_lateness_ms,
    first(event_key ORDER BY key_events DESC NULLS LAST, event_key) AS top_key,
    coalesce(max(key_events), 0) AS top_key_events
FROM device_log LEFT JOIN arrivals USING (log_partition, log_offset)
GROUP BY log_partition
