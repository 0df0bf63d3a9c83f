-- uses: word_count_windowed
SELECT format('[{}@{}/{}] {}', word, window_start, window_end, word_count) AS line
FROM word_count_windowed
