-- uses: word_occurrences
SELECT word, count(*) AS word_count FROM word_occurrences GROUP BY word
