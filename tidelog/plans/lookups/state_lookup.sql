-- uses: distinct_requests, open_window_scan, device_last_seen_table
SELECT request_id, store_name, lookup_key,
    (
        SELECT coalesce(sum(event_count), 0)::BIGINT
        FROM open_window_scan
        WHERE scope = store_name
            AND counter_key = lookup_key
            AND window_start BETWEEN from_ms AND to_ms
    ) AS open_event_count,
    (
        SELECT max(t.seen_ms)
        FROM device_last_seen_table t
        WHERE store_name = 'device'
            AND device_id = lookup_key
            AND t.seen_ms BETWEEN from_ms AND to_ms
    ) AS seen_ms
FROM distinct_requests
WHERE store_name IN ('device', 'block')
