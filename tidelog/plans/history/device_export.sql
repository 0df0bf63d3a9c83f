-- uses: enriched_events
SELECT log_partition, log_offset, record_key,
    to_json({
        'id': device_id,
        'action': device_action,
        'count': payload_count,
        'timestamp': event_ms,
        'history': {
            'deviceCountInWindow': device_count,
            'deviceBlockCountInWindow': block_count,
            'lastSeenTimestamp': last_seen_ms,
            'windowStartTime': window_start
        },
        'meta': {'topic': topic, 'partition': log_partition::TEXT, 'offset': log_offset::TEXT}
    })::TEXT AS value_json
FROM enriched_events
