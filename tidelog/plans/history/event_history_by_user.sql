WITH complete AS (
    SELECT event_id, user_id, event_type, epoch_us(ts) // 1000 AS event_ms,
        event_ms // 86400000 * 86400000 AS window_start
    FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
)
SELECT *,
    rank() OVER (PARTITION BY user_id, window_start ORDER BY event_ms, event_id) - 1 AS user_count,
    rank() OVER (PARTITION BY event_type, window_start ORDER BY event_ms, event_id) - 1
        AS type_count,
    coalesce(max(event_ms) OVER (
        PARTITION BY user_id ORDER BY event_ms, event_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ), 0) AS last_seen_ms
FROM complete
