-- uses: enriched_events
SELECT retention_minutes, count(log_offset) AS expired_events,
    count(*) FILTER (full_device_count > 0) AS wrong_device_counts,
    count(*) FILTER (full_block_count > 0) AS wrong_block_counts
FROM (SELECT unnest([1, 5, 60, 360, 1440]) AS retention_minutes)
LEFT JOIN enriched_events ON newest_window_start - window_start >= retention_minutes * 60000
GROUP BY retention_minutes
