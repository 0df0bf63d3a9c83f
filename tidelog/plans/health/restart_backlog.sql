-- uses: resume_offsets
WITH records AS (
    SELECT *, coalesce(log_offset >= resume_offset, true) AS unread
    FROM (
        SELECT 'device_log' AS log_name, * FROM device_log
        UNION ALL SELECT 'text_log', * FROM text_log
        UNION ALL SELECT 'last_seen_log', * FROM last_seen_log
    )
    LEFT JOIN resume_offsets USING (log_name, log_partition)
)
SELECT log_name, log_partition, resume_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (unread) AS unread_records,
    min(epoch_us(record_ts) // 1000) FILTER (unread) AS oldest_unread_ms
FROM records
GROUP BY ALL
