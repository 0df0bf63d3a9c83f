-- uses: device_events, last_seen_snapshot
SELECT device_id, log_ms, table_ms,
    CASE
        WHEN table_ms IS NULL THEN 'missing'
        WHEN log_ms IS NULL THEN 'orphan'
        WHEN table_ms < log_ms THEN 'stale'
        ELSE 'current'
    END AS status
FROM (SELECT device_id, max(event_ms) AS log_ms FROM device_events GROUP BY ALL)
FULL JOIN last_seen_snapshot USING (device_id)
