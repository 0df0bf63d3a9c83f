-- Every word, and whether its record came within the grace period.
-- uses: word_occurrences
SELECT *,
    max(event_ms) OVER (PARTITION BY log_partition ORDER BY log_offset)
        < window_start + 86400000 AS kept
FROM word_occurrences
