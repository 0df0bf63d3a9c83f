-- uses: word_count
SELECT word || ' ' || word_count AS line FROM word_count
