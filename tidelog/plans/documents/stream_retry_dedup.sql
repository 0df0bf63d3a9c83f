SELECT log_partition, log_offset, record_key, epoch_us(record_ts) // 1000 AS event_ms,
    octet_length(record_value) AS value_bytes
FROM device_log
QUALIFY max(event_ms) OVER (PARTITION BY log_partition ORDER BY log_offset) >= event_ms + 86400000
    OR row_number() OVER (
        PARTITION BY log_partition, record_key, record_ts, record_value ORDER BY log_offset
    ) = 1
