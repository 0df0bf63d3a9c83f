-- uses: enriched_events
SELECT count(*) AS event_count,
    count(*) FILTER (expired) AS expired_events,
    count(*) FILTER (previous_ms IS NULL) AS first_sightings,
    min(event_ms) AS min_event_ms, max(event_ms) AS max_event_ms,
    max(device_count) AS max_device_count, max(block_count) AS max_block_count
FROM enriched_events
