-- uses: graced_occurrences
SELECT word, window_start, window_start + 60000 AS window_end, count(*) AS word_count
FROM graced_occurrences
WHERE kept
GROUP BY ALL
