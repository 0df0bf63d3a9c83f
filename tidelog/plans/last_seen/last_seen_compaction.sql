-- uses: table_updates
SELECT log_partition, log_offset, record_key, event_ms AS seen_ms, is_delete,
    octet_length(record_value) AS value_bytes
FROM table_updates
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY log_partition, record_key)
    AND NOT (is_delete AND event_ms + 86400000 <= max(event_ms) OVER (PARTITION BY log_partition))
