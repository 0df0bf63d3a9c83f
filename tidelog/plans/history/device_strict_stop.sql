-- uses: device_quarantine
WITH stops AS (
    SELECT log_partition, min(log_offset) AS stop_offset, arg_min(reason, log_offset) AS reason
    FROM device_quarantine
    GROUP BY ALL
)
SELECT log_partition, stop_offset, reason,
    count(*) FILTER (stop_offset IS NULL OR log_offset < stop_offset) AS events_written,
    count(*) FILTER (log_offset >= stop_offset) AS records_left
FROM device_log LEFT JOIN stops USING (log_partition)
GROUP BY ALL
