-- uses: device_events, last_seen_versions
SELECT e.log_partition, e.log_offset, device_id, event_ms, valid_from_ms IS NOT NULL AS matched,
    coalesce(valid_from_ms, own_seen_ms) AS last_seen_ms
FROM device_events e
LEFT JOIN last_seen_versions v
    ON v.record_key = device_id
    AND valid_from_ms < event_ms
    AND event_ms <= coalesce(valid_to_ms, 9223372036854775807)
