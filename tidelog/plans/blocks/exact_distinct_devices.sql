-- What approx_distinct_devices estimates.
-- uses: daily_events
SELECT ['block_day', 'block', 'day', 'all'][grouping(record_key, day_start) + 1] AS grain,
    record_key, day_start, count(*) AS event_count, count(DISTINCT device_id) AS devices
FROM daily_events
GROUP BY CUBE (record_key, day_start)
HAVING event_count > 0
