-- Each word's occurrences per hour.
-- uses: word_occurrences
SELECT hour_start, word, count(*) AS word_count FROM word_occurrences GROUP BY ALL
