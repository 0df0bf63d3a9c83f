-- uses: word_occurrences
SELECT word, window_start, window_start + 60000 AS window_end, count(*) AS word_count
FROM word_occurrences
GROUP BY ALL
