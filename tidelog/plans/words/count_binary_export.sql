-- uses: word_count
SELECT hex(word) AS key_hex, printf('%016X', word_count) AS value_hex, word, word_count
FROM word_count
