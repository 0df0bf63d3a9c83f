-- uses: device_events
WITH gaps AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY device_id ORDER BY event_ms) AS gap_ms
    FROM device_events
), numbered AS (
    SELECT *,
        count(*) FILTER (gap_ms > 1800000) OVER (PARTITION BY device_id ORDER BY event_ms)
            AS session
    FROM gaps
)
SELECT device_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS event_count,
    count(DISTINCT record_key) AS distinct_blocks
FROM numbered
GROUP BY device_id, session
