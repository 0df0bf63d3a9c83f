-- uses: device_events
WITH counted AS (
    SELECT *,
        row_number() OVER (PARTITION BY log_partition, record_key, window_start ORDER BY log_offset)
            AS count_in_window
    FROM device_events
    QUALIFY max(event_ms) OVER (PARTITION BY log_partition ORDER BY log_offset)
        < window_start + 86400000
), labelled AS (
    SELECT *, list_sort(list_append(
        [entry FOR entry IN meta IF entry[1] <> 'countInTimeWindow'],
        ('countInTimeWindow', count_in_window::TEXT)
    )) AS labels
    FROM counted
)
SELECT log_partition, log_offset, record_key, device_id, window_start, count_in_window,
    array_to_string([entry[1] || '=' || coalesce(entry[2], 'null') FOR entry IN labels], ',')
        AS meta_text
FROM labelled
