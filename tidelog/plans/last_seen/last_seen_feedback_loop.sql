-- uses: device_events
WITH paired AS (
    SELECT *,
        max(event_ms) OVER (
            PARTITION BY device_id ORDER BY event_ms
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS previous_ms
    FROM device_events
)
SELECT log_partition, log_offset, device_id, event_ms, previous_ms IS NOT NULL AS matched,
    coalesce(previous_ms, own_seen_ms) AS last_seen_ms
FROM paired
