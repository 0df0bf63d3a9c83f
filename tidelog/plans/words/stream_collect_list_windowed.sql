-- uses: graced_occurrences
SELECT word, window_start, count(*) AS word_count,
    string_agg(log_partition || ':' || log_offset, ',' ORDER BY event_ms, log_partition, log_offset)
        AS positions
FROM graced_occurrences
WHERE kept
GROUP BY ALL
