-- uses: enriched_events
SELECT log_partition, log_offset, device_id, event_ms, last_seen_ms,
    previous_ms IS NULL AS first_sighting
FROM enriched_events
