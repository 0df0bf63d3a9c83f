-- uses: word_occurrences
SELECT window_ms, word, event_ms // window_ms * window_ms AS window_start, count(*) AS word_count
FROM (
    SELECT word, event_ms, unnest([5000, 60000, 3600000, 86400000]::BIGINT[]) AS window_ms
    FROM word_occurrences
)
GROUP BY ALL
