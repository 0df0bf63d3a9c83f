-- uses: enriched_events, last_seen_asof_join
SELECT log_partition, log_offset, record_key, e.device_id, e.event_ms, window_start, device_count,
    block_count, coalesce(previous_ms, j.last_seen_ms) AS last_seen_ms,
    CASE WHEN previous_ms IS NOT NULL THEN 'log' WHEN j.matched THEN 'table' ELSE 'document' END
        AS seen_source
FROM enriched_events e JOIN last_seen_asof_join j USING (log_partition, log_offset)
