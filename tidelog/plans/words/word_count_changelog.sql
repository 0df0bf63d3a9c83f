-- uses: word_occurrences
SELECT log_partition, log_offset, word_pos, word, window_start,
    row_number() OVER (
        PARTITION BY word, window_start ORDER BY event_ms, log_partition, log_offset, word_pos
    ) AS running_count
FROM word_occurrences
