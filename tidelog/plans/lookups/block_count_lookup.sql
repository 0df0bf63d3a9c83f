-- uses: distinct_requests, key_count_windowed
SELECT request_id, lookup_key, coalesce(sum(c.event_count), 0)::BIGINT AS event_count,
    coalesce(max(c.event_count), 0) AS peak_count,
    first(window_start ORDER BY c.event_count DESC, window_start) AS peak_window_start
FROM distinct_requests
LEFT JOIN key_count_windowed c ON record_key = lookup_key AND window_start BETWEEN from_ms AND to_ms
WHERE store_name = 'block'
GROUP BY request_id, lookup_key
