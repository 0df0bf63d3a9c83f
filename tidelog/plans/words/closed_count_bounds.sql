-- The least and the most that stream_word_count_closed may count in each closed window. A watermark
-- lags by a batch, so a record that is overdue by the clock of all partitions may still be counted.
-- uses: word_occurrences
WITH timed AS (
    SELECT *, max(event_ms) OVER (ORDER BY log_offset) >= window_start + 86400000 AS overdue
    FROM word_occurrences
    QUALIFY max(event_ms) OVER () >= window_start + 86400000
)
SELECT word, window_start, count(*) FILTER (NOT overdue) AS least_count, count(*) AS most_count
FROM timed
GROUP BY ALL
