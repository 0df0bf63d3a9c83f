-- uses: graced_occurrences
SELECT word, window_start, row_number() OVER (PARTITION BY word, window_start) AS running_count,
    format('[{}@{}/{}] {}', word, window_start, window_start + 60000, running_count) AS line
FROM graced_occurrences
WHERE kept
