-- uses: device_events
SELECT log_partition, record_key, window_start, count(*) AS event_count,
    string_agg(device_id, ',' ORDER BY log_offset) AS device_ids
FROM device_events
GROUP BY ALL
