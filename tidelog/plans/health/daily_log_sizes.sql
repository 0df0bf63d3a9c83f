-- The manifest of an archive, but for its checksums, for which DuckDB has no function.
SELECT log_name, log_partition,
    floor(epoch_us(record_ts) / 86400000000)::BIGINT * 86400000 AS day_start,
    count(*) AS record_count, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) - count(record_value) AS null_values,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM (
    SELECT 'device_log' AS log_name, * FROM device_log
    UNION ALL SELECT 'text_log', * FROM text_log
    UNION ALL SELECT 'last_seen_log', * FROM last_seen_log
)
GROUP BY ALL
