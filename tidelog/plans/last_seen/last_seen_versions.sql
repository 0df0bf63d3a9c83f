-- uses: table_updates
SELECT log_partition, log_offset, record_key, event_ms AS valid_from_ms,
    lead(event_ms) OVER in_time AS valid_to_ms,
    lead(if(is_delete, 'delete', 'update')) OVER in_time AS ended_by,
    device_action
FROM table_updates
WINDOW in_time AS (PARTITION BY record_key ORDER BY event_ms, log_partition, log_offset)
QUALIFY NOT is_delete
