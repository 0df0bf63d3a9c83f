-- uses: stream_device_history
SELECT log_partition, log_offset,
    concat(
        'Device [id=', device_id, ', action=', coalesce(device_action, 'null'),
        ', count=', payload_count, ', timestamp=', event_ms,
        ', history=History [deviceCountInWindow=', device_count,
        ', deviceBlockCountInWindow=', block_count, ', lastSeenTimestamp=', last_seen_ms,
        ', windowStartTime=', window_start, '], meta={partition=', log_partition,
        ', offset=', log_offset, ', topic=', topic, ', applicationId=fleet-enricher}]'
    ) AS line
FROM stream_device_history
