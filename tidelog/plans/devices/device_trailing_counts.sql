-- uses: device_events
SELECT log_partition, log_offset, record_key, device_id, event_ms,
    count(*) OVER (
        PARTITION BY device_id ORDER BY event_ms RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING
    ) AS device_count,
    count(*) OVER (
        PARTITION BY record_key ORDER BY event_ms RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING
    ) AS block_count
FROM device_events
