-- uses: word_occurrences
SELECT word, running_count, word || ' ' || running_count AS line
FROM (SELECT word, row_number() OVER (PARTITION BY word) AS running_count FROM word_occurrences)
