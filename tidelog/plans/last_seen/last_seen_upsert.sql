-- uses: latest_by_key, resume_offsets
WITH old_table AS (
    SELECT log_partition, record_key, log_offset AS old_offset
    FROM table_updates JOIN resume_offsets USING (log_name, log_partition)
    WHERE log_offset < resume_offset
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY log_partition, record_key)
        AND NOT is_delete
)
SELECT log_partition, record_key,
    CASE
        WHEN old_offset IS NULL THEN 'insert'
        WHEN log_offset IS NULL THEN 'delete'
        WHEN log_offset = old_offset THEN 'keep'
        ELSE 'update'
    END AS merge_action,
    log_offset, seen_ms, device_action
FROM latest_by_key FULL JOIN old_table USING (log_partition, record_key)
