-- uses: distinct_requests, device_events
SELECT request_id, lookup_key, event_ms IS NOT NULL AS found, event_ms AS seen_ms, record_key,
    device_action
FROM distinct_requests
LEFT JOIN device_events ON device_id = lookup_key AND event_ms BETWEEN from_ms AND to_ms
WHERE store_name = 'device'
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY event_ms DESC, log_partition DESC, log_offset DESC
) = 1
