-- uses: device_events, last_seen_snapshot
SELECT log_partition, log_offset, device_id, event_ms, table_ms IS NOT NULL AS matched,
    coalesce(table_ms, own_seen_ms) AS last_seen_ms
FROM device_events LEFT JOIN last_seen_snapshot USING (device_id)
